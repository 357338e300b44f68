"""Declared schemas of the register tables and of the feeds that change them.

Every table is read with an explicit schema: nothing is inferred, a missing or
mistyped column is an error, and extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

ITEMS = "items_list"
EMPLOYEES = "employees_list"
CONSIGNMENTS = "consignment"
UNITS = "property_list"
REQUESTS = "equipment_requests"
STATE_CHANGES = "state_changes"
ITEM_ARRIVALS = "item_arrivals"
EMPLOYEE_ARRIVALS = "employee_arrivals"
CONSIGNMENT_ARRIVALS = "consignment_arrivals"
UNIT_ARRIVALS = "unit_arrivals"
REQUEST_FORMS = "request_forms"
STOCKTAKE_SCANS = "stocktake_scans"
REGISTER_EDITS = "register_edits"
FAULT_REPORTS = "fault_reports"

REGISTER_TABLES = (ITEMS, EMPLOYEES, CONSIGNMENTS, UNITS)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, S, D, TS, I = T.LongType(), T.StringType(), T.DateType(), T.TimestampType(), T.IntegerType()

SCHEMAS: dict[str, T.StructType] = {
    ITEMS: _schema(("items_id", L), ("title", S)),
    EMPLOYEES: _schema(("employee_id", L), ("full_name", S), ("birth_date", D), ("department", S)),
    CONSIGNMENTS: _schema(("consignment_id", L), ("number_consignment", S), ("receipt_date", D)),
    UNITS: _schema(
        ("property_id", L),
        ("items_id", L),
        ("consignment_id", L),
        ("inventory_number", L),
        ("employee_owner", L),
        ("state", L),
    ),
    REQUESTS: _schema(
        ("request_id", L),
        ("op", S),
        ("employee_id", L),
        ("property_ids", T.ArrayType(L, True)),
        ("requested_at", TS),
        ("received_at", TS),
        ("note", S),
    ),
    STATE_CHANGES: _schema(
        ("change_id", L),
        ("property_id", L),
        ("new_state", L),
        ("new_owner", L),
        ("reason", S),
        ("changed_at", TS),
        ("received_at", TS),
    ),
    ITEM_ARRIVALS: _schema(("arrival_batch", L), ("line_no", I), ("title", S)),
    EMPLOYEE_ARRIVALS: _schema(
        ("arrival_batch", L), ("line_no", I), ("full_name", S), ("birth_date", D), ("department", S)
    ),
    CONSIGNMENT_ARRIVALS: _schema(
        ("arrival_batch", L), ("line_no", I), ("number_consignment", S), ("receipt_date", S)
    ),
    UNIT_ARRIVALS: _schema(
        ("arrival_batch", L),
        ("line_no", I),
        ("items_id", L),
        ("consignment_id", L),
        ("employee_owner", L),
    ),
    REQUEST_FORMS: _schema(("form_id", L), ("requester_name", S), ("birth_date", D), ("department", S)),
    STOCKTAKE_SCANS: _schema(("scan_id", L), ("items_id", L), ("tag", S)),
    FAULT_REPORTS: _schema(("report_id", L), ("property_id", L), ("severity", I), ("complaint", S), ("reported_at", TS)),
    REGISTER_EDITS: _schema(
        ("edit_id", L),
        ("edited_at", TS),
        ("table_name", S),
        ("items_id", L),
        ("employee_id", L),
        ("consignment_id", L),
        ("body", S),
    ),
}

# Primary key (first column) of each register table.
PRIMARY_KEYS = {
    ITEMS: "items_id",
    EMPLOYEES: "employee_id",
    CONSIGNMENTS: "consignment_id",
    UNITS: "property_id",
}

# Columns the register declares NOT NULL; birth_date and employee_owner may be NULL.
REQUIRED_COLUMNS = {
    CONSIGNMENTS: ("consignment_id", "number_consignment", "receipt_date"),
    EMPLOYEES: ("employee_id", "full_name", "department"),
    ITEMS: ("items_id", "title"),
    UNITS: ("property_id", "items_id", "consignment_id", "inventory_number", "state"),
}

# Column descriptions kept as column metadata when a register snapshot is written.
COLUMN_DESCRIPTIONS = {
    "items_id": "model key",
    "title": "model name",
    "full_name": "employee name",
    "department": "employee department",
    "number_consignment": "note number, letters and digits",
    "receipt_date": "date of arrival",
    "inventory_number": "inventory number",
    "employee_owner": "holder",
    "state": "1 free, 2 assigned, 3 in repair, 4 written off",
}

UNIT_COLUMNS = [f.name for f in SCHEMAS[UNITS].fields]
