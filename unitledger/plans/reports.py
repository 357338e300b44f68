"""Register reports: the readable unit register, stock statistics and related summaries.

Every report is a lazy DataFrame over the four register tables. Reports that
show units start from the unit table (the fact table), keep repeated rows, and
leave out units whose model or delivery note is missing, as the register view
does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger import schemas as S
from unitledger.functions.labels import FREE, NO_HOLDER, inventory_tag, state_label
from unitledger.operators.joins import left_join_spreading_nulls
from unitledger.sources.register import Register, check_files, read_register, read_table


def _is(col: str, value: int) -> Column:
    return F.col(col) == F.lit(value)


def matched_units(reg: Register, *unit_cols: str) -> DataFrame:
    """Unit rows whose model and delivery note both exist, with title, note number and date.

    Inner joins on non-NULL keys; the catalogue side is small and AQE turns that
    join into a broadcast at run time once it has measured it.
    """
    cols = list(dict.fromkeys(["items_id", "consignment_id", *unit_cols]))
    units = reg.units.select(*cols)
    items = reg.items.select("items_id", "title")
    notes = reg.consignments.select("consignment_id", "number_consignment", "receipt_date")
    return units.join(items, "items_id").join(notes, "consignment_id")


def _with_holder_name(units: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``full_name`` of ``employee_owner``; 'n/d' for no holder, unknown holder or NULL name."""
    names = employees.select(F.col("employee_id").alias("employee_owner"), F.col("full_name"))
    out = left_join_spreading_nulls(units, names, "employee_owner")
    return out.withColumn("full_name", F.coalesce("full_name", F.lit(NO_HOLDER)))


def unit_register(reg: Register) -> DataFrame:
    """One readable row per unit: title, note, 'IZp-' tag, holder name and state label."""
    rows = matched_units(reg, "property_id", "inventory_number", "employee_owner", "state")
    rows = _with_holder_name(rows, reg.employees)
    return rows.select(
        "property_id",
        "title",
        "number_consignment",
        "receipt_date",
        inventory_tag(F.col("inventory_number")).alias("inventory_number"),
        "full_name",
        state_label(F.col("state")).alias("state"),
    )


def stock_statistics(reg: Register) -> DataFrame:
    """Stock per title: all matched units, free units (state 1) and the rest.

    One pass over the units: the delivery-note check is a semi join, then a
    partial (map-side) count per model collapses the rows before the title join,
    so the hot model costs one row per partition. Equal titles merge.
    """
    units = reg.units.select("items_id", "consignment_id", "state")
    notes = reg.consignments.select("consignment_id")
    per_item = (
        units.join(notes, "consignment_id", "left_semi")
        .groupBy("items_id")
        .agg(F.count(F.lit(1)).alias("total_cnt"), F.count_if(_is("state", FREE)).alias("free_cnt"))
    )
    per_title = (
        per_item.join(reg.items.select("items_id", "title"), "items_id")
        .groupBy(F.col("title").alias("equp"))
        .agg(F.sum("total_cnt").alias("total_cnt"), F.sum("free_cnt").alias("free_cnt"))
    )
    return per_title.select(
        "equp",
        F.col("total_cnt").cast("long"),
        F.col("free_cnt").cast("long"),
        (F.col("total_cnt") - F.col("free_cnt")).cast("long").alias("busy_cnt"),
    )


def stock_statistics_from_register_view(reg: Register) -> DataFrame:
    """Stock statistics computed the long way, from the readable register and its labels.

    Kept as a cross-check of :func:`stock_statistics`; both agree whenever keys are unique.
    """
    view = unit_register(reg)
    free_label = state_label(F.lit(FREE))
    return (
        view.groupBy(F.col("title").alias("equp"))
        .agg(F.count(F.lit(1)).alias("total_cnt"), F.count_if(F.col("state") == free_label).alias("free_cnt"))
        .withColumn("busy_cnt", F.col("total_cnt") - F.col("free_cnt"))
    )


def titles_out_of_stock(reg: Register) -> DataFrame:
    """Titles with units but none free."""
    return stock_statistics(reg).where(F.col("free_cnt") == 0).select("equp", "total_cnt", "busy_cnt")


def items_without_units(reg: Register) -> DataFrame:
    """Catalogue models that no unit refers to."""
    used = reg.units.select("items_id").distinct()
    return reg.items.join(used, "items_id", "left_anti").select("items_id", "title")


def unit_state_distribution(reg: Register) -> DataFrame:
    """Units per state code, with the label and how many have a holder."""
    return (
        reg.units.groupBy("state")
        .agg(F.count(F.lit(1)).alias("units"), F.count("employee_owner").alias("owned"))
        .select("state", state_label(F.col("state")).alias("label"), "units", "owned")
    )


def _held_units(reg: Register, *unit_cols: str) -> DataFrame:
    """Units held by registered employees, counted as ``n`` per holder and ``unit_cols``, with the employee's columns.

    Counting comes before the join, so a holder of very many units costs it a few rows.
    """
    staff = reg.employees.select(
        F.col("employee_id").alias("employee_owner"), "full_name", "department"
    )
    cols = list(dict.fromkeys(["employee_owner", *unit_cols]))
    return (
        reg.units.select(*cols)
        .where(F.col("employee_owner").isNotNull())
        .groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        .join(staff, "employee_owner")
        .withColumnRenamed("employee_owner", "employee_id")
    )


def _units_if(condition: Column) -> Column:
    """Counted units for which ``condition`` holds."""
    return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0)))


def employee_holdings(reg: Register) -> DataFrame:
    """Per holding employee: units by state and the sorted distinct titles held."""
    held = _held_units(reg, "items_id", "state")
    per_emp = held.groupBy("employee_id", "items_id").agg(
        F.first("full_name").alias("full_name"),
        F.first("department").alias("department"),
        F.sum("n").alias("units"),
        *[_units_if(_is("state", s)).alias(n) for s, n in
          ((1, "free_state"), (2, "assigned"), (3, "in_repair"), (4, "written_off"))],
    )
    with_title = per_emp.join(reg.items.select("items_id", "title"), "items_id", "left")
    out = with_title.groupBy("employee_id").agg(
        F.first("full_name").alias("full_name"),
        F.first("department").alias("department"),
        F.sum("units").alias("units"),
        F.sum("free_state").alias("free_state"),
        F.sum("assigned").alias("assigned"),
        F.sum("in_repair").alias("in_repair"),
        F.sum("written_off").alias("written_off"),
        F.array_sort(F.collect_set("title")).alias("titles"),
    )
    known = F.col("free_state") + F.col("assigned") + F.col("in_repair") + F.col("written_off")
    return out.select(
        "employee_id",
        "full_name",
        "department",
        F.col("units").cast("long"),
        F.col("free_state").cast("long"),
        F.col("assigned").cast("long"),
        F.col("in_repair").cast("long"),
        F.col("written_off").cast("long"),
        (F.col("units") - known).cast("long").alias("other_state"),
        "titles",
    )


def department_holdings(reg: Register) -> DataFrame:
    """Per department of holding employees: holders, units held and units assigned."""
    held = _held_units(reg, "state")
    per_emp = held.groupBy("department", "employee_id").agg(
        F.sum("n").alias("units"), _units_if(_is("state", 2)).alias("assigned_units")
    )
    return per_emp.groupBy("department").agg(
        F.count(F.lit(1)).alias("holders"),
        F.sum("units").cast("long").alias("units"),
        F.sum("assigned_units").cast("long").alias("assigned_units"),
    )


def stock_by_department_title(reg: Register) -> DataFrame:
    """Per (department, title): units held, distinct holders, units assigned."""
    held = _held_units(reg, "items_id", "state").join(reg.items.select("items_id", "title"), "items_id")
    per_emp = held.groupBy("department", "title", "employee_id").agg(
        F.sum("n").alias("units"), _units_if(_is("state", 2)).alias("assigned")
    )
    return per_emp.groupBy("department", "title").agg(
        F.sum("units").cast("long").alias("units"),
        F.count(F.lit(1)).alias("holders"),
        F.sum("assigned").cast("long").alias("assigned"),
    )


def consignment_stock(reg: Register) -> DataFrame:
    """Per delivery note (all notes): units that arrived on it, free units and distinct models."""
    per_note_item = reg.units.groupBy("consignment_id", "items_id").agg(
        F.count(F.lit(1)).alias("units"), F.count_if(_is("state", FREE)).alias("free_cnt")
    )
    per_note = per_note_item.groupBy("consignment_id").agg(
        F.sum("units").alias("units"),
        F.sum("free_cnt").alias("free_cnt"),
        F.count("items_id").alias("distinct_items"),
    )
    notes = reg.consignments.select("consignment_id", "number_consignment", "receipt_date")
    out = notes.join(per_note, "consignment_id", "left")
    return out.select(
        "consignment_id",
        "number_consignment",
        "receipt_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("units", "free_cnt", "distinct_items")],
    )


def stock_by_receipt_year(reg: Register) -> DataFrame:
    """Units per (title, year of arrival), with how many are free now."""
    rows = matched_units(reg, "state")
    return rows.groupBy("title", F.year("receipt_date").alias("receipt_year")).agg(
        F.count(F.lit(1)).alias("units"), F.count_if(_is("state", FREE)).alias("free_cnt")
    )


def monthly_receipts(reg: Register) -> DataFrame:
    """Per month of receipt: notes received, units they brought, distinct models among them."""
    notes = reg.consignments.select("consignment_id", F.date_format("receipt_date", "yyyy-MM").alias("month"))
    per_note = reg.units.groupBy("consignment_id", "items_id").agg(F.count(F.lit(1)).alias("units"))
    units = per_note.join(notes, "consignment_id")
    by_month_item = units.groupBy("month", "items_id").agg(F.sum("units").alias("units"))
    unit_side = by_month_item.groupBy("month").agg(
        F.sum("units").alias("units"), F.count("items_id").alias("items")
    )
    note_side = notes.groupBy("month").agg(F.count(F.lit(1)).alias("notes"))
    out = note_side.join(unit_side, note_side["month"].eqNullSafe(unit_side["month"]), "left")
    return out.select(
        note_side["month"],
        "notes",
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
    )


def units_missing_from_register(reg: Register) -> DataFrame:
    """Unit rows the register view drops because their model or delivery note is missing."""
    items = reg.items.select("items_id", F.lit(True).alias("_item"))
    notes = reg.consignments.select("consignment_id", F.lit(True).alias("_note"))
    units = reg.units.select("property_id", "items_id", "consignment_id")
    flagged = units.join(items, "items_id", "left").join(notes, "consignment_id", "left")
    return flagged.where(F.col("_item").isNull() | F.col("_note").isNull()).select(
        "property_id",
        "items_id",
        "consignment_id",
        F.col("_item").isNull().alias("missing_item"),
        F.col("_note").isNull().alias("missing_consignment"),
    )


def owner_state_mismatches(reg: Register) -> DataFrame:
    """Assigned units without a holder and free units with one."""
    problem = F.when(_is("state", 2) & F.col("employee_owner").isNull(), F.lit("assigned_without_holder")).when(
        _is("state", FREE) & F.col("employee_owner").isNotNull(), F.lit("free_with_holder")
    )
    return (
        reg.units.select("property_id", "state", "employee_owner", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def inventory_number_clashes(reg: Register) -> DataFrame:
    """Inventory numbers carried by two or more distinct units."""
    pairs = reg.units.where(F.col("inventory_number").isNotNull()).select("inventory_number", "property_id").distinct()
    return (
        pairs.groupBy("inventory_number")
        .agg(F.count(F.lit(1)).alias("units"), F.array_sort(F.collect_list("property_id")).alias("property_ids"))
        .where(F.col("units") >= 2)
    )


def repeated_note_numbers(reg: Register) -> DataFrame:
    """Delivery-note numbers (non-empty) used by two or more notes."""
    notes = reg.consignments.where(F.col("number_consignment").isNotNull() & (F.col("number_consignment") != ""))
    return (
        notes.groupBy("number_consignment")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.array_sort(F.collect_list("consignment_id")).alias("consignment_ids"),
            F.min("receipt_date").alias("first_date"),
            F.max("receipt_date").alias("last_date"),
        )
        .where(F.col("_n") >= 2)
        .drop("_n")
    )


def scan_register(spark: SparkSession, base: str) -> DataFrame:
    """Read the four register tables with their declared schemas and count the rows of each.

    A column that is missing or has another type in any file is an error.
    """
    for name in S.REGISTER_TABLES:
        check_files(spark, base, name)
    counts = [
        read_table(spark, base, name).groupBy().agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in S.REGISTER_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Jobs over a folder of tables: (spark, folder) -> DataFrame.

def unit_register_job(spark: SparkSession, base: str) -> DataFrame:
    return unit_register(read_register(spark, base))


def stock_statistics_job(spark: SparkSession, base: str) -> DataFrame:
    """Stock per title, sorted by title."""
    return stock_statistics(read_register(spark, base)).orderBy("equp")


def titles_out_of_stock_job(spark: SparkSession, base: str) -> DataFrame:
    return titles_out_of_stock(read_register(spark, base))


def items_without_units_job(spark: SparkSession, base: str) -> DataFrame:
    return items_without_units(read_register(spark, base))


def unit_state_distribution_job(spark: SparkSession, base: str) -> DataFrame:
    return unit_state_distribution(read_register(spark, base))


def employee_holdings_job(spark: SparkSession, base: str) -> DataFrame:
    return employee_holdings(read_register(spark, base))


def department_holdings_job(spark: SparkSession, base: str) -> DataFrame:
    return department_holdings(read_register(spark, base))


def stock_by_department_title_job(spark: SparkSession, base: str) -> DataFrame:
    return stock_by_department_title(read_register(spark, base))


def consignment_stock_job(spark: SparkSession, base: str) -> DataFrame:
    return consignment_stock(read_register(spark, base))


def stock_by_receipt_year_job(spark: SparkSession, base: str) -> DataFrame:
    return stock_by_receipt_year(read_register(spark, base))


def monthly_receipts_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_receipts(read_register(spark, base))


def units_missing_from_register_job(spark: SparkSession, base: str) -> DataFrame:
    return units_missing_from_register(read_register(spark, base))


def owner_state_mismatches_job(spark: SparkSession, base: str) -> DataFrame:
    return owner_state_mismatches(read_register(spark, base))


def inventory_number_clashes_job(spark: SparkSession, base: str) -> DataFrame:
    return inventory_number_clashes(read_register(spark, base))


def repeated_note_numbers_job(spark: SparkSession, base: str) -> DataFrame:
    return repeated_note_numbers(read_register(spark, base))
