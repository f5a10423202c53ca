"""Jobs for the secondary feeds: workbooks, flat files, REST responses and team-site lists."""
