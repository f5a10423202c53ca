"""Readers for landing tables, folders of files, export documents and binary workbooks."""
