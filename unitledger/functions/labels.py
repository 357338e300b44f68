"""Register labels, tags, rejection messages and receipts as Spark column expressions.

Labels and messages are query output and must stay byte for byte as below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# State code -> readable label shown by the register; any other code (or NULL) gets OTHER_STATE_LABEL.
STATE_LABELS = {
    1: "Незакреплено за сотрудником(свободно)",
    2: "Закреплено за сотрудником",
    3: "В ремонте",
    4: "Списано",
}
OTHER_STATE_LABEL = "n/d state"

FREE, ASSIGNED, IN_REPAIR, WRITTEN_OFF = 1, 2, 3, 4
UNAVAILABLE_STATES = (ASSIGNED, IN_REPAIR, WRITTEN_OFF)

# Prefix of the printed inventory number, and the holder name shown for units nobody holds.
INVENTORY_TAG_PREFIX = "IZp-"
NO_HOLDER = "n/d"

# Outcome codes of issue and return requests, in the order the checks run.
OK, UNKNOWN_EMPLOYEE, UNKNOWN_UNITS, UNAVAILABLE_UNITS, NOTHING_HELD = "OK", "E1", "E2", "E3", "E4"

# Rejection messages and hints, and the receipt keys, as the register reports them.
MSG_UNKNOWN_EMPLOYEE = "Некорректный ID сотрудника"
MSG_UNKNOWN_UNITS_PREFIX = "Несуществующий ID ->> "
HINT_UNKNOWN_UNITS = "Проверьте введенный массив _property_id"
MSG_UNAVAILABLE = "Попытка закрепить недоступное оборудование"
HINT_UNAVAILABLE = "Убедитесь, что оборудование не занято, не списано и не находится в ремонте (state)"
MSG_NOTHING_HELD = "Попытка открепить от сотрудника оборудование, которое за ним не было закреплено"
RECEIPT_ISSUED_TO = "Закреплено за сотрудником"
RECEIPT_RETURNED_FROM = "Откреплено от сотрудника"
RECEIPT_EQUIPMENT = "Оборудование"


def state_label(state: Column) -> Column:
    """Readable label of a state code."""
    expr = F
    out = None
    for code, label in STATE_LABELS.items():
        out = (expr if out is None else out).when(state == code, F.lit(label))
    return out.otherwise(F.lit(OTHER_STATE_LABEL))


def inventory_tag(number: Column) -> Column:
    """'IZp-' followed by the number in decimal, unpadded; NULL stays NULL."""
    return F.concat(F.lit(INVENTORY_TAG_PREFIX), number.cast("string"))


def json_id_list(ids: Column) -> Column:
    """Render an array of ids as a JSON array with ', ' separators, NULL elements as null."""
    body = F.array_join(F.transform(ids, lambda x: F.coalesce(x.cast("string"), F.lit("null"))), ", ")
    return F.concat(F.lit("["), body, F.lit("]"))


def outcome_message(status: Column, missing_ids: Column) -> Column:
    return (
        F.when(status == UNKNOWN_EMPLOYEE, F.lit(MSG_UNKNOWN_EMPLOYEE))
        .when(status == UNKNOWN_UNITS, F.concat(F.lit(MSG_UNKNOWN_UNITS_PREFIX), json_id_list(missing_ids)))
        .when(status == UNAVAILABLE_UNITS, F.lit(MSG_UNAVAILABLE))
        .when(status == NOTHING_HELD, F.lit(MSG_NOTHING_HELD))
    )


def outcome_hint(status: Column) -> Column:
    return F.when(status == UNKNOWN_UNITS, F.lit(HINT_UNKNOWN_UNITS)).when(
        status == UNAVAILABLE_UNITS, F.lit(HINT_UNAVAILABLE)
    )


def receipt(op: Column, employee_name: Column, titles: Column) -> Column:
    """The JSON receipt of a successful request: the employee's name first, then the titles.

    NULL values are kept as JSON null; output is compact.
    """
    opts = {"ignoreNullFields": "false"}
    issued = F.to_json(F.struct(employee_name.alias(RECEIPT_ISSUED_TO), titles.alias(RECEIPT_EQUIPMENT)), opts)
    returned = F.to_json(
        F.struct(employee_name.alias(RECEIPT_RETURNED_FROM), titles.alias(RECEIPT_EQUIPMENT)), opts
    )
    return F.when(op == "issue", issued).otherwise(returned)
