"""Parser for waybill XML files, in which each `waybill` element assigns one driver to one car for a shift."""

from collections.abc import Callable
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from fleetmart.functions.text import trim_white_space, remove_white_space
from fleetmart.functions.times import parse_year_first
from fleetmart.operators.skew import repartition_small_input

# The elements that are read from a waybill. All others are ignored.
WAYBILL_SCHEMA = StructType(
    [
        StructField("issuedt", StringType()),
        StructField("car", StringType()),
        StructField("driver", StructType([StructField("license", StringType())])),
        StructField(
            "period",
            StructType(
                [StructField("start", StringType()), StructField("stop", StringType())]
            ),
        ),
    ]
)

# Incomplete uploads have a different file extension.
IS_WAYBILL_FILE = "endswith(file_name, '.xml')"

# Length of the waybill number, which immediately precedes '.xml' in the file name.
_NUMBER_LENGTH = 14


def parse_waybill_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its valid `shifts`, plus the `reason` and XML text if validation fails.

    A waybill is valid if it has a car, a driver license and three valid timestamps. The reason is
    'unreadable' (malformed XML), 'no_waybill' or 'invalid_waybill'.
    """
    shifts_expr = f"""filter(
        transform(waybills, waybill -> struct(
            {parse_year_first(trim_white_space("waybill.issuedt"))} AS issue_dt,
            {trim_white_space("waybill.car")} AS car_plate_num,
            {parse_year_first(trim_white_space("waybill.period.start"))} AS work_start_dt,
            {parse_year_first(trim_white_space("waybill.period.stop"))} AS work_end_dt,
            {remove_white_space("waybill.driver.license")} AS driver_pers_num
        )),
        shift -> shift.car_plate_num <> '' AND shift.driver_pers_num <> '' AND shift.issue_dt IS NOT NULL
            AND shift.work_start_dt IS NOT NULL AND shift.work_end_dt IS NOT NULL
    )"""
    parse_waybills = _make_element_parser("waybill", WAYBILL_SCHEMA)
    parsed_df = repartition_small_input(files_df).withColumn(
        "waybills", parse_waybills(expr("binary(xml_text)"))
    )
    return parsed_df.selectExpr(
        "*", f"{shifts_expr} AS shifts", "array_size(waybills) AS waybill_cnt"
    ).selectExpr(
        "file_name",
        "landed_dt",
        "shifts",
        "bigint(coalesce(array_size(shifts), 0)) AS valid_cnt",
        "coalesce(waybill_cnt, 0) - valid_cnt AS invalid_cnt",
        """CASE WHEN waybill_cnt IS NULL THEN 'unreadable'
                WHEN waybill_cnt = 0 THEN 'no_waybill'
                WHEN invalid_cnt > 0 THEN 'invalid_waybill' END AS reason""",
        "if(reason IS NULL, NULL, make_valid_utf8(xml_text)) AS xml_text",
    )


def get_accepted_waybills(parsed_df: DataFrame) -> DataFrame:
    """Return one row per valid waybill in the parsed files."""
    waybill_num_expr = (
        f"right(left(file_name, length(file_name) - length('.xml')), {_NUMBER_LENGTH})"
    )
    # With plain `inline`, the optimizer would infer an extra filter that parses every file a second time.
    shifts_df = parsed_df.selectExpr(
        "file_name", f"{waybill_num_expr} AS waybill_num", "inline_outer(shifts)"
    )
    return shifts_df.where("issue_dt IS NOT NULL")


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed files that were fully or partially rejected."""
    return parsed_df.where("reason IS NOT NULL").drop("shifts")


def _make_element_parser(tag: str, schema: StructType) -> Callable[[Column], Column]:
    """Build a UDF that parses a file's `tag` elements, in any namespace, into `schema`. Malformed XML yields null.

    `from_xml` isn't used because it accepts text after the root element, keeps the last of repeated
    children and finds elements at one depth only. The helpers are nested so that they are serialized
    with the UDF and shipped to the executors.
    """
    result_type = ArrayType(schema)
    arrow_type = to_arrow_type(result_type)

    def convert_element(
        element: ElementTree.Element | None, data_type: DataType
    ) -> dict | str | None:
        if element is None:
            return None
        if isinstance(data_type, StructType):
            return {
                field.name: convert_element(element.find(field.name), field.dataType)
                for field in data_type.fields
            }
        return "".join(element.itertext())

    def try_decode_utf8(content: bytes) -> str | bytes:
        """Decode as UTF-8, falling back to the raw bytes so that the parser uses the declared encoding."""
        try:
            return content.decode()
        except UnicodeDecodeError:
            return content

    def parse_document(content: bytes | None) -> list | None:
        try:
            root = ElementTree.fromstring(try_decode_utf8(content or b""))
        except (ElementTree.ParseError, LookupError, ValueError):
            return None
        for element in root.iter():
            element.tag = element.tag.rpartition("}")[2]
        return [convert_element(element, schema) for element in root.iter(tag)]

    @arrow_udf(result_type)
    def read_elements(documents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_document(content) for content in documents.to_pylist()], arrow_type
        )

    return read_elements
