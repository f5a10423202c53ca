"""Pure Python reference implementations of plans that parse JSON or CSV, follow links or iterate.

Each takes a landing folder and computes the expected rows record by record, without Spark.
"""

import csv
import io
import json
import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from tallyhouse.entities import OPPORTUNITIES, ENTITIES, FEEDBACK
from tests.support import read_landing_table, run_reference_sql

INVALID = object()
ISO_PATTERN = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)?"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


class Written(str):
    """A JSON number preserved as its source text."""


def parse_json(text, **options):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, **options)
    except (TypeError, ValueError):
        return INVALID


def parse_json_raw_numbers(text):
    return parse_json(text, parse_int=Written, parse_float=Written)


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def value_if_type(value, expected_type):
    return value if type(value) is expected_type else None


def scalar_text(value):
    if isinstance(value, (dict, list)) or value is None:
        return None
    return str(value) if isinstance(value, str) else json.dumps(value)


def parse_timestamp(text, pattern=ISO_PATTERN):
    if isinstance(text, str) and re.fullmatch(pattern, text, re.ASCII):
        try:
            return datetime.fromisoformat(text.rstrip("Z"))
        except ValueError:
            pass
    return None


def parse_utc_timestamp(text):
    return parse_timestamp(text, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ")


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def as_rows(columns: str, tuples) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in tuples]


def read_valid_exports(data_dir):
    for file in read_landing_table(data_dir, "export_files"):
        document = parse_json(file["body"])
        export_date = parse_timestamp(get_nested(document, "export_date"))
        has_data = isinstance(get_nested(document, "data"), dict)
        if file["file_name"].endswith(".json") and export_date and has_data:
            yield file["file_name"], export_date, document


def export_manifest_check(data_dir):
    valid_exports = {name: rest for name, *rest in read_valid_exports(data_dir)}
    rows = []
    for file in read_landing_table(data_dir, "export_files"):
        name = file["file_name"]
        if name not in valid_exports:
            rows.append(
                (
                    name,
                    "unreadable" if name.endswith(".json") else "ignored",
                    *[None] * 3,
                )
            )
            continue
        export_date, document = valid_exports[name]
        actual = Counter(
            {
                key: len(value_if_type(v, list) or [])
                for key, v in document["data"].items()
            }
        )
        counts = value_if_type(document.get("record_counts"), dict)
        declared = Counter(
            {
                key: value_if_type(count, int) or 0
                for key, count in (counts or {}).items()
            }
        )
        status = (
            "no_counts"
            if counts is None
            else "ok" if declared == actual else "mismatch"
        )
        declared_records = None if counts is None else declared.total()
        rows.append(
            (name, status, export_date.date(), declared_records, actual.total())
        )
    return as_rows("file_name status export_day declared_records found_records", rows)


def export_records_flatten(data_dir):
    key_fields = {entity.name: entity.key for entity in ENTITIES}
    rows = [
        (
            *(name, entity, record_no, export_date, document.get("environment")),
            scalar_text(get_nested(record, key_fields.get(entity))),
            sum(
                value is not None
                for value in (value_if_type(record, dict) or {}).values()
            ),
            {"json": record},
        )
        for name, export_date, document in read_valid_exports(data_dir)
        for entity, records in document["data"].items()
        for record_no, record in enumerate(value_if_type(records, list) or [], 1)
    ]
    columns = "file_name entity record_no export_date environment record_key filled_fields record"
    return as_rows(columns, rows)


def loadable_records(document, entity):
    for record_no, element in enumerate(
        value_if_type(document["data"].get(entity.name), list) or [], 1
    ):
        record = {field: get_nested(element, field) for field in entity.fields}
        if entity is not OPPORTUNITIES or any(
            value is not None for value in record.values()
        ):
            yield record_no, record


def enriched_cells(entity, raw):
    """Return a record's enriched values, using null or non-null placeholders for derived fields."""
    record = dict(raw)
    for name in (
        "created_date",
        "close_date",
        "last_modified",
        "submitted_date",
        "last_updated",
    ):
        if name in record:
            record[name] = parse_timestamp(record[name])

    def derive_placeholder(*inputs):
        return all(record[name] is not None for name in inputs) or None

    if entity is OPPORTUNITIES:
        record["notes"] = (raw["notes"] or "").strip()
        record.update(
            {name: raw[name] and raw[name].strip() for name in ("customer", "product")}
        )
        date_parts = [derive_placeholder("created_date")] * 3
        derived = [
            derive_placeholder("created_date", "close_date"),
            derive_placeholder("amount", "probability"),
            1,
            1,
        ]
        return (*record.values(), *date_parts, *derived)
    if entity is FEEDBACK:
        days = raw["response_days"]
        is_number = type(days) in (int, float) or re.fullmatch(
            DECIMAL_PATTERN, str(days)
        )
        record["response_days"] = float(days) if is_number else None
        record["comment"] = (raw["comment"] or "").strip()
        return (
            *record.values(),
            bool(raw["comment"]),
            1,
            1,
            derive_placeholder("submitted_date"),
        )
    margin = derive_placeholder("unit_cost", "unit_price")
    values = [
        derive_placeholder("quantity", "unit_cost"),
        derive_placeholder("quantity", "unit_price"),
    ]
    return (
        *record.values(),
        *values,
        margin,
        margin if raw["unit_price"] else None,
        1,
        1,
        1,
    )


def export_transform_run(data_dir):
    rows = []
    for name, _, document in read_valid_exports(data_dir):
        for entity in ENTITIES:
            if elements := value_if_type(document["data"].get(entity.name), list):
                enriched = [
                    enriched_cells(entity, r)
                    for _, r in loadable_records(document, entity)
                ]
                score = None
                if enriched:
                    null_ratio = Fraction(
                        sum(row.count(None) for row in enriched),
                        sum(map(len, enriched)),
                    )
                    duplicate_ratio = Fraction(
                        len(enriched) - len(set(enriched)), len(enriched)
                    )
                    score = float(
                        round(100 - 50 * null_ratio - 30 * duplicate_ratio, 2)
                    )
                rows.append((name, entity.name, len(elements), len(enriched), score))
    return as_rows("file_name entity records_in records_out quality_score", rows)


def stream_export_ingest(data_dir):
    latest = {}
    for name, export_date, document in sorted(
        read_valid_exports(data_dir), key=lambda e: (e[1], e[0])
    ):
        for entity in ENTITIES:
            for record_no, record in loadable_records(document, entity):
                key = scalar_text(record[entity.key])
                measure = record[entity.measure]
                measure = None if measure is None else float(measure)
                upsert_key = (name, record_no) if key is None else key
                latest[entity, upsert_key] = (
                    entity.name,
                    name,
                    record_no,
                    key,
                    export_date,
                    measure,
                )
    return as_rows(
        "entity file_name record_no record_key export_date measure", latest.values()
    )


def export_to_warehouse_run(data_dir):
    rows_by_entity = group_rows(stream_export_ingest(data_dir), "entity")
    documents = [document for _, _, document in read_valid_exports(data_dir)]
    rows = [
        (
            entity.table,
            sum(
                1 for document in documents for _ in loadable_records(document, entity)
            ),
            len(rows_by_entity[entity.name,]),
            math.fsum(row["measure"] or 0 for row in rows_by_entity[entity.name,]),
        )
        for entity in ENTITIES
    ]
    rows.append(
        ("total", sum(row[1] for row in rows), sum(row[2] for row in rows), None)
    )
    return as_rows("table_name records_loaded row_count control_total", rows)


def sales_csv_analysis(data_dir):
    rows = []
    for (name,), lines in group_rows(
        read_landing_table(data_dir, "transaction_csv"), "file_name"
    ).items():
        fields = {
            line["line_no"]: next(csv.reader([line["line_text"]]))
            for line in lines
            if line["line_text"]
        }
        header = fields.pop(1, None)
        if header is None:
            continue
        sales = {}
        for line_no in sorted(fields):
            sale = {
                "amount": "0",
                "category": "Unknown",
                **dict(zip(header, fields[line_no])),
            }
            if len(fields[line_no]) == len(header) and re.fullmatch(
                DECIMAL_PATTERN, sale["amount"].strip()
            ):
                sales[line_no] = sale
        revenue = sum(Fraction(sale["amount"].strip()) for sale in sales.values())
        top_categories = dict(
            Counter(sale["category"] for sale in sales.values()).most_common(3)
        )
        revenue_stats = Decimal(round(revenue * 100)) / 100, float(
            round(revenue / max(len(sales), 1), 2)
        )
        array_values = (
            list(top_categories),
            list(top_categories.values()),
            list(sales)[:3],
        )
        rows.append(
            (name, len(sales), len(fields) - len(sales), *revenue_stats, *array_values)
        )
    return as_rows(
        "file_name total_transactions rejected total_revenue average_sale top_categories "
        "top_counts sample_lines",
        rows,
    )


def parse_flat_records(file_name, body):
    """Parse a CSV or JSON file into records, each an iterable of (field, value) pairs."""
    if file_name.endswith(".csv") and body:
        header, *lines = [
            line for line in csv.reader(io.StringIO(body, "")) if line
        ] or [[]]
        return [zip(header, line + [None] * len(header)) for line in lines]
    objects = (
        value_if_type(parse_json_raw_numbers(body), list)
        if file_name.endswith(".json")
        else None
    )
    if objects and all(isinstance(obj, dict) for obj in objects):
        if not any(
            isinstance(value, (dict, list)) for obj in objects for value in obj.values()
        ):
            return [obj.items() for obj in objects]
    return []


def flat_file_etl(data_dir):
    rows = []
    for file in read_landing_table(data_dir, "drop_files"):
        name = file["file_name"]
        for record_no, record in enumerate(parse_flat_records(name, file["body"]), 1):
            for field, text in {
                k.lower().strip(): scalar_text(v) for k, v in record
            }.items():
                rows.append(
                    (
                        name,
                        record_no,
                        field,
                        None if text in ("", "null", "None") else text,
                    )
                )
    return as_rows("data_source record_no field value", rows)


def count_iqr_outliers(values):
    values = [float(value) for value in values if value is not None]
    if len(values) < 2:
        return 0
    q1, _, q3 = statistics.quantiles(values, n=4, method="inclusive")
    return sum(
        not q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1) for value in values
    )


def compute_quality_metrics(rows, outliers):
    """Return the null count, duplicate count and percentage, and score for equal-length rows."""
    missing = sum(row.count(None) for row in rows)
    duplicates = len(rows) - len(set(rows))
    missing_pct = Fraction(100 * missing, len(rows) * len(rows[0]) or 1)
    duplicate_pct = round(Fraction(100 * duplicates, len(rows)), 2)
    penalty = (
        min(20, missing_pct) + min(15, duplicate_pct) + min(10, Fraction(outliers, 10))
    )
    return missing, duplicates, duplicate_pct, float(round(100 - penalty, 1))


def value_class(text):
    if text is None:
        return "null"
    if re.fullmatch(DECIMAL_PATTERN, text):
        return "float" if "." in text else "integer"
    return (
        "boolean"
        if text.lower() in ("true", "false")
        else "date" if parse_timestamp(text) else "string"
    )


def inbox_inspection_run(data_dir):
    reports = []
    for file in read_landing_table(data_dir, "drop_files"):
        name = file["file_name"]
        null_markers = ("", "null", "NULL", "None") if name.endswith(".csv") else ()
        records = [
            {
                key: None if value in null_markers else scalar_text(value)
                for key, value in record
            }
            for record in parse_flat_records(name, file["body"])
        ]
        if not records:
            reports.append((name, False, *[None] * 7))
            continue
        columns = {
            key: [record.get(key) for record in records]
            for key in sorted(set().union(*records))
        }
        column_types = {
            key: set(map(value_class, values)) for key, values in columns.items()
        }
        numeric_columns = [
            k
            for k, types in column_types.items()
            if set() < types - {"null"} <= {"integer", "float"}
        ]
        mixed_columns = [key for key, types in column_types.items() if len(types) > 2]
        outliers = sum(count_iqr_outliers(columns[key]) for key in numeric_columns)
        missing, duplicates, _, score = compute_quality_metrics(
            [tuple(map(r.get, columns)) for r in records], outliers
        )
        reports.append(
            (
                name,
                True,
                len(records),
                numeric_columns,
                mixed_columns,
                missing,
                duplicates,
                outliers,
                score,
            )
        )
    names = "file_name loaded total_rows numeric_columns mixed_columns missing_cells duplicate_rows"
    return as_rows(f"{names} outliers quality_score", reports)


def find_violations(entity, batch):
    rows = [
        tuple(None if r[name] != r[name] else r[name] for name in entity.fields)
        for r in batch
    ]
    columns = dict(zip(entity.fields, zip(*rows)))
    numeric_columns = [
        name for name, dtype in entity.fields.items() if dtype in ("int", "double")
    ]
    outliers = sum(count_iqr_outliers(columns[name]) for name in numeric_columns)
    _, _, duplicate_pct, score = compute_quality_metrics(rows, outliers)
    required = columns.keys() - {"notes", "comment", "response_days"}
    checks = {
        "duplicates": duplicate_pct > 5,
        "missing": any(5 * columns[name].count(None) > len(rows) for name in required),
        "outliers": outliers > 50,
        "score": score < 80,
    }
    return [name for name, is_violated in checks.items() if is_violated]


def gated_warehouse_run(data_dir):
    landing_rows = {
        entity: read_landing_table(data_dir, entity.landing_table)
        for entity in ENTITIES
    }
    violations = {
        (file, entity): find_violations(entity, batch)
        for entity, rows in landing_rows.items()
        for (file,), batch in group_rows(rows, "source_file").items()
    }
    rejected_files = {file for (file, _), rules in violations.items() if rules}
    latest = {}
    for entity, rows in landing_rows.items():
        for row in sorted(rows, key=lambda row: (row["export_date"], row["row_id"])):
            is_empty = all(
                row[name] is None or row[name] != row[name] for name in entity.fields
            )
            if row["source_file"] not in rejected_files and not (
                entity is OPPORTUNITIES and is_empty
            ):
                key = row["row_id"] if row[entity.key] is None else row[entity.key]
                latest[entity, key] = row["source_file"], entity
    current_counts = Counter(latest.values())
    rows = [
        (f, e.name, rules, f not in rejected_files, current_counts[f, e])
        for (f, e), rules in violations.items()
    ]
    return as_rows("source_file entity breaches loaded records_current", rows)


def matches_type(field, dtype, value):
    is_number = type(value) in (int, float)
    if field.endswith("_date") or field.startswith("last_"):
        return parse_timestamp(value) is not None
    if field == "response_days":
        return is_number or bool(
            re.fullmatch(DECIMAL_PATTERN, value_if_type(value, str) or "")
        )
    if dtype == "int":
        return is_number and -(2**31) <= value < 2**31 and value == int(value)
    return (
        is_number
        if dtype == "double"
        else type(value) is {"string": str, "boolean": bool}[dtype]
    )


def export_schema_drift(data_dir):
    schemas = {entity.name: entity.fields for entity in ENTITIES}
    drift_counts = Counter()
    for name, export_date, document in read_valid_exports(data_dir):
        for entity, elements in document["data"].items():
            schema = schemas.get(entity, {})
            for record in (
                item
                for item in value_if_type(elements, list) or []
                if isinstance(item, dict)
            ):
                non_null_fields = [
                    field for field in schema if record.get(field) is not None
                ]
                drifts = {
                    "extra": record.keys() - schema.keys(),
                    "absent": schema.keys() - record.keys(),
                    "misfit": [
                        f
                        for f in non_null_fields
                        if not matches_type(f, schema[f], record[f])
                    ],
                }
                drift_counts.update(
                    (name, entity, f, drift, export_date)
                    for drift in drifts
                    for f in drifts[drift]
                )
    rows = [(*key, affected) for key, affected in drift_counts.items()]
    return as_rows("file_name entity field drift export_date affected", rows)


def get_successful_responses(data_dir, request_key, paging=None):
    """Return each request's first successful response, with records and next link, per fetch."""
    fetches = defaultdict(dict)
    for row in sorted(
        read_landing_table(data_dir, "api_responses"),
        key=lambda row: row["response_id"],
    ):
        if row["status_code"] in (200, 201, 202) and paging in (None, row["paging"]):
            body = parse_json(row["body"])
            keys = [
                key
                for key in ("results", "data", "items")
                if key in (value_if_type(body, dict) or {})
            ]
            records = value_if_type(body[keys[0]] if keys else body, list) or []
            response = {**row, "records": records, "next": get_nested(body, "next")}
            fetches[row["fetch_id"]].setdefault(row[request_key], response)
    return fetches


def api_paged_extract(data_dir):
    rows = []
    for fetch_id, pages in get_successful_responses(data_dir, "page", "page").items():
        records, page_no = [], 1
        while page := pages.get(page_no):
            records += [
                (page["endpoint"], page_no, record) for record in page["records"]
            ]
            size = len(page["records"])
            if size == 0 or (size < page["page_size"] and not page["next"]):
                for record_no, (*source, record) in enumerate(records, 1):
                    record_id = value_if_type(get_nested(record, "id"), int)
                    rows.append(
                        (fetch_id, record_no, *source, record_id, {"json": record})
                    )
                break
            page_no += 1
    return as_rows("fetch_id record_no endpoint page record_id record", rows)


def api_failed_fetches(data_dir):
    def has_next_page(page):
        return page["records"] and (
            page["next"] or len(page["records"]) >= page["page_size"]
        )

    rows = []
    pages_by_fetch = get_successful_responses(data_dir, "page", "page")
    responses = read_landing_table(data_dir, "api_responses")
    for fetch_id, endpoint, paging in group_rows(
        responses, "fetch_id", "endpoint", "paging"
    ):
        pages, page_no = pages_by_fetch[fetch_id], 1
        while page_no in pages and has_next_page(pages[page_no]):
            page_no += 1
        if paging == "page" and page_no not in pages:
            rows.append((fetch_id, endpoint, page_no))
    return as_rows("fetch_id endpoint missing_page", rows)


def api_cursor_walk(data_dir):
    rows = []
    for fetch_id, pages in get_successful_responses(data_dir, "url", "cursor").items():
        url = next((url for url, page in pages.items() if page["page"] == 1), None)
        visited, outcome = {}, None
        while outcome is None:
            if url in visited or url not in pages:
                outcome = "loop" if url in visited else "broken"
            else:
                page = visited[url] = pages[url]
                url = page["next"]
                outcome = None if page["records"] and url else "complete"
        records_before = 0
        for hop, page in enumerate(visited.values(), 1):
            rows.append(
                (
                    fetch_id,
                    hop,
                    page["response_id"],
                    len(page["records"]),
                    records_before,
                    outcome,
                )
            )
            records_before += len(page["records"])
    return as_rows("fetch_id hop response_id records records_before outcome", rows)


def api_filtered_records(data_dir):
    field_types = {
        "id": int,
        "userId": int,
        "postId": int,
        "title": str,
        "completed": bool,
    }
    rows = [
        (
            *(page["response_id"], record_no, page["endpoint"]),
            *[
                value_if_type(get_nested(record, key), dtype)
                for key, dtype in field_types.items()
            ],
        )
        for pages in get_successful_responses(data_dir, "url").values()
        for page in pages.values()
        for record_no, record in enumerate(page["records"], 1)
        if page["endpoint"] in ("posts", "comments")
        or (page["endpoint"] == "todos" and get_nested(record, "completed") is True)
    ]
    return as_rows(
        "response_id record_no endpoint record_id user_id post_id title completed", rows
    )


def api_error_summary(data_dir):
    error_classes = {
        401: "authentication",
        403: "forbidden",
        404: "not_found",
        429: "rate_limit",
    }
    error_classes.update(
        {None: "no_response", **dict.fromkeys(range(500, 600), "server")}
    )
    responses = {
        row["response_id"]: row for row in read_landing_table(data_dir, "api_responses")
    }
    groups, succeeded_later = defaultdict(list), set()
    for _, row in sorted(responses.items(), reverse=True):
        status = row["status_code"]
        body = parse_json(row["body"])
        request = row["fetch_id"], row["url"]
        if status in (200, 201, 202):
            succeeded_later.add(request)
            continue
        candidates = [
            value_if_type(get_nested(body, "message"), str),
            value_if_type(get_nested(body, "error"), str),
            row["body"] or None if body is INVALID else None,
            None if status is None else f"API Error {status}",
        ]
        message = next((text for text in candidates if text is not None), None)
        group = groups[row["endpoint"], error_classes.get(status, "other"), message]
        group.append((row["fetch_id"], request in succeeded_later))
    rows = [
        (*key, len(group), len(dict(group)), sum(recovered for _, recovered in group))
        for key, group in groups.items()
    ]
    return as_rows("endpoint error_class message failures fetches recovered", rows)


def latest_payloads(data_dir, kind):
    payloads = read_landing_table(data_dir, "site_payloads")
    latest = {}
    for row in sorted(payloads, key=lambda row: (row["fetched_at"], row["payload_id"])):
        results = get_nested(parse_json(row["body"]), "d", "results")
        if row["kind"] == kind and isinstance(results, list):
            latest[row["site_url"], row["target"]] = {**row, "results": results}
    return latest


def parse_count(value):
    is_digits = isinstance(value, str) and re.fullmatch("[0-9]+", value)
    return int(value) if is_digits else value_if_type(value, int)


def list_catalog(data_dir):
    rows = []
    for (site, _), payload in latest_payloads(data_dir, "lists").items():
        for list_no, entry in enumerate(payload["results"], 1):
            list_id, title, web_url = (
                scalar_text(get_nested(entry, key))
                for key in ("Id", "Title", "ParentWebUrl")
            )
            url = (
                None
                if None in (title, web_url)
                else f"{web_url}/Lists/{title.replace(' ', '')}"
            )
            metadata = parse_count(get_nested(entry, "ItemCount")), parse_utc_timestamp(
                get_nested(entry, "Created")
            )
            rows.append(
                (payload["payload_id"], list_no, site, list_id, title, *metadata, url)
            )
    return as_rows(
        "payload_id list_no site_url list_id title item_count created url", rows
    )


def file_catalog(data_dir):
    rows = [
        (
            *(
                *library_key,
                file_no,
                scalar_text(get_nested(entry, "Name")),
                parse_count(get_nested(entry, "Length")),
            ),
            scalar_text(get_nested(entry, "ServerRelativeUrl")),
            parse_utc_timestamp(get_nested(entry, "TimeLastModified")),
        )
        for library_key, payload in latest_payloads(data_dir, "files").items()
        for file_no, entry in enumerate(payload["results"], 1)
    ]
    return as_rows("site_url library file_no name size url modified", rows)


def search_results_flatten(data_dir):
    rows = []
    path = ("d", "query", "PrimaryQueryResult", "RelevantResults", "Table", "Rows")
    for row in read_landing_table(data_dir, "site_payloads"):
        hits = (
            value_if_type(get_nested(parse_json(row["body"]), *path), list)
            if row["kind"] == "search"
            else None
        )
        for hit_no, hit in enumerate(hits or [], 1):
            cells = {
                get_nested(c, "Key"): get_nested(c, "Value")
                for c in value_if_type(get_nested(hit, "Cells"), list) or []
            }
            cells.pop(None, None)
            for key, value in cells.items():
                search = row["site_url"], row["target"]
                rows.append(
                    (row["payload_id"], hit_no, key, *search, scalar_text(value))
                )
    return as_rows("payload_id hit_no field site_url search_text value", rows)


def list_export_csv(data_dir):
    rows = []
    for list_key, payload in latest_payloads(data_dir, "items").items():
        items = [value_if_type(item, dict) or {} for item in payload["results"]]
        raw_items = parse_json_raw_numbers(payload["body"])["d"]["results"]
        fields = {key for item in items for key in item if not key.startswith("__")}
        for item_no, (item, raw_item) in enumerate(zip(items, raw_items), 1):
            for field in fields:
                value = scalar_text(get_nested(raw_item, field))
                if isinstance(item.get(field), (dict, list)):
                    value = json.dumps(
                        item[field], separators=(",", ":"), ensure_ascii=False
                    )
                rows.append((*list_key, item_no, field, value))
    return as_rows("site_url list_title item_no field value", rows)


def simulate_sync(data_dir):
    """Upsert the sync records and return the resulting items and the action counts per list."""
    items, actions = {}, []
    for list_key, payload in latest_payloads(data_dir, "items").items():
        for entry in payload["results"]:
            if item_id := value_if_type(get_nested(entry, "Id"), int):
                values = [scalar_text(entry.get(key)) for key in ("Title", "Status")]
                items[list_key, str(item_id)] = (
                    *list_key,
                    item_id,
                    None,
                    "kept",
                    *values,
                )
    records = {
        row["record_id"]: row for row in read_landing_table(data_dir, "sync_records")
    }
    for record_id, record in sorted(records.items()):
        list_key, updates = (record["site_url"], record["list_title"]), (
            record["title"],
            record["status"],
        )
        if item := items.get((list_key, record["item_ref"])):
            values = [
                old if new is None else new for old, new in zip(item[-2:], updates)
            ]
            items[list_key, record["item_ref"]] = (
                *item[:3],
                record_id,
                "updated",
                *values,
            )
        else:
            items[record_id] = (*list_key, None, record_id, "created", *updates)
        actions.append((list_key, "updated" if item else "created"))
    return items.values(), Counter(actions)


def list_merged_items(data_dir):
    items, _ = simulate_sync(data_dir)
    return as_rows("site_url list_title item_id record_id action title status", items)


def list_sync_run(data_dir):
    items, action_counts = simulate_sync(data_dir)
    item_counts = Counter(item[:2] for item in items)
    rows = [
        (
            *list_key,
            action_counts[list_key, "created"],
            action_counts[list_key, "updated"],
            item_counts[list_key],
        )
        for list_key in {list_key for list_key, _ in action_counts}
    ]
    return as_rows("site_url list_title created updated items_after", rows)


def iterative_outlier_trim(data_dir):
    versions = read_landing_table(data_dir, "opportunity_rows")
    latest = {
        row["row_id"] if row["opportunity_id"] is None else row["opportunity_id"]: row
        for row in sorted(versions, key=lambda row: (row["export_date"], row["row_id"]))
    }
    valid_deals = [
        deal
        for deal in latest.values()
        if None not in (deal["region"], deal["amount"])
        and not math.isnan(deal["amount"])
    ]
    rows = []
    for (region,), deals in group_rows(valid_deals, "region").items():
        amounts, iterations = [deal["amount"] for deal in deals], 0
        while True:
            mean, std = statistics.fmean(amounts), (
                statistics.stdev(amounts) if len(amounts) > 1 else 0.0
            )
            inliers = [
                amount
                for amount in amounts
                if std == 0 or abs(amount - mean) <= 3 * std
            ]
            if len(inliers) == len(amounts):
                break
            amounts, iterations = inliers, iterations + 1
        rows.append(
            (
                region,
                len(deals),
                len(amounts),
                iterations,
                mean,
                std,
                min(amounts),
                max(amounts),
            )
        )
    return as_rows(
        "region values_in values_kept rounds mean std min_kept max_kept", rows
    )


REFERENCE_IMPLEMENTATIONS = {
    function.__name__: function
    for function in (
        export_manifest_check,
        export_records_flatten,
        export_transform_run,
        export_to_warehouse_run,
        stream_export_ingest,
        sales_csv_analysis,
        flat_file_etl,
        api_paged_extract,
        api_failed_fetches,
        api_cursor_walk,
        api_filtered_records,
        api_error_summary,
        list_catalog,
        file_catalog,
        search_results_flatten,
        list_export_csv,
        list_merged_items,
        list_sync_run,
        iterative_outlier_trim,
        inbox_inspection_run,
        gated_warehouse_run,
        export_schema_drift,
    )
}


def expected_rows(plan: str, data_dir: str) -> list[dict]:
    """Return a plan's expected rows from its Python reference, or else from its reference SQL."""
    return (
        REFERENCE_IMPLEMENTATIONS[plan](data_dir)
        if plan in REFERENCE_IMPLEMENTATIONS
        else run_reference_sql(plan, data_dir)
    )
