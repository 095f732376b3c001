"""Parser for bank payment files: one file per half hour, with a header and one tab-separated payment per line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.functions.times import half_hour_slot, parse_day_first
from fleetmart.operators.skew import repartition_small_input

# Schema of a payment line. Fields are matched by position; the file header is ignored.
PAYMENT_FIELDS = {
    "transaction_dt": "timestamp_ntz",
    "card_num": "string",
    "transaction_amt": "decimal(12,2)",
}

# Incomplete uploads have a different file extension.
IS_PAYMENT_FILE = "endswith(file_name, '.csv')"

_AMOUNT_PATTERN = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?\z"


def parse_payment_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed `PAYMENT_FIELDS` and an `outcome` column to every line.

    The outcome is 'loaded', 'empty', or the first failed check among 'field_count', 'bad_time' and
    'bad_amount'. Fields are neither quoted nor trimmed. Spark's CSV type parsing is too permissive
    for monetary values: it reads the amount '12,50' as 1250.
    """
    line_expr = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    field_exprs = (
        f"{_parse_field(f'get(fields, {index})', data_type)} AS {name}"
        for index, (name, data_type) in enumerate(PAYMENT_FIELDS.items())
    )
    # Filters aren't pushed down through `inline`, so each line is split and parsed only once.
    parsed_df = repartition_small_input(lines_df).selectExpr(
        "*", rf"split({line_expr}, '\t') AS fields"
    )
    parsed_df = parsed_df.selectExpr(
        "* EXCEPT (fields)",
        f"inline(array(struct({', '.join(field_exprs)}, if(fields = array(''), 0, size(fields)) AS field_cnt)))",
    )
    return parsed_df.selectExpr(
        "* EXCEPT (field_cnt)",
        f"""CASE WHEN field_cnt = 0 THEN 'empty'
                 WHEN field_cnt <> {len(PAYMENT_FIELDS)} THEN 'field_count'
                 WHEN transaction_dt IS NULL THEN 'bad_time'
                 WHEN transaction_amt IS NULL THEN 'bad_amount'
                 ELSE 'loaded' END AS outcome""",
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that are valid payments."""
    return parsed_df.where("outcome = 'loaded'").drop("line_text", "outcome")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, each with its rejection `reason`."""
    rejected_df = parsed_df.where("outcome NOT IN ('loaded', 'empty')")
    return rejected_df.selectExpr(
        "line_id", "file_name", "line_text", "outcome AS reason"
    )


def payment_file_name(timestamp_expr: str) -> str:
    """Build a SQL expression for the name of the file that should contain a payment made at `timestamp_expr`."""
    slot_expr = f"left(CAST({half_hour_slot(timestamp_expr)} AS string), 16)"
    return f"concat('payment_', translate({slot_expr}, ' :', '_-'), '.csv')"


def _parse_field(field_expr: str, data_type: str) -> str:
    """Build a SQL expression that parses `field_expr` from the bank's format to `data_type`, or null if invalid."""
    if data_type == "timestamp_ntz":
        return parse_day_first(field_expr)
    if data_type == "string":
        return f"if({field_expr} = '', NULL, {field_expr})"
    return f"if({field_expr} RLIKE r'{_AMOUNT_PATTERN}', try_cast({field_expr} AS {data_type}), NULL)"
