"""Schemas and storage layout of the core tables and their quarantine tables."""

from fleetmart.functions.numbers import MONEY_TOTAL_TYPE
from fleetmart.functions.times import week_start, year_start
from fleetmart.sources.payment_lines import PAYMENT_FIELDS
from fleetmart.storage.table import TableSpec

# The warehouse run that added a row.
_RUN_AUDIT_COLUMNS = {"run_no": "int"}

# When a version's source row landed, the run or merge of late-arriving data that inserted it, and the
# last merge that changed its validity interval.
_VERSION_AUDIT_COLUMNS = {
    "landed_dt": "timestamp_ntz",
    **_RUN_AUDIT_COLUMNS,
    "merge_no": "bigint",
    "revision_no": "bigint",
}

# Dimensions are partitioned by end_dt to co-locate the current versions, which are the only rows a
# nightly load rewrites. Bucketing limits the impact of a late-arriving row to a subset of the keys.
DIM_CARS = TableSpec(
    "dim_cars",
    {
        "plate_num": "string",
        "start_dt": "timestamp_ntz",
        "model_name": "string",
        "revision_dt": "date",
        "deleted_flag": "string",
        "end_dt": "timestamp_ntz",
    },
    audit=_VERSION_AUDIT_COLUMNS,
    partition_by=year_start("end_dt"),
    searched_by=("landed_dt",),
    bucket_by="plate_num",
    gathered=False,
)
DIM_DRIVERS = TableSpec(
    "dim_drivers",
    {
        "personnel_num": "string",
        "start_dt": "timestamp_ntz",
        "driver_license_num": "string",
        "first_name": "string",
        "last_name": "string",
        "middle_name": "string",
        "driver_license_dt": "date",
        "card_num": "string",
        "birth_dt": "date",
        "deleted_flag": "string",
        "end_dt": "timestamp_ntz",
    },
    audit={"source_card_num": "string", **_VERSION_AUDIT_COLUMNS},
    partition_by=year_start("end_dt"),
    searched_by=("landed_dt",),
    bucket_by="personnel_num",
    gathered=False,
)
DIM_CLIENTS = TableSpec(
    "dim_clients",
    {
        "phone_num": "string",
        "start_dt": "timestamp_ntz",
        "card_num": "string",
        "deleted_flag": "string",
        "end_dt": "timestamp_ntz",
    },
    audit={"order_id": "bigint", **_VERSION_AUDIT_COLUMNS},
    partition_by=week_start("end_dt"),
    searched_by=("landed_dt",),
    bucket_by="phone_num",
    gathered=False,
)

FACT_WAYBILLS = TableSpec(
    "fact_waybills",
    {
        "waybill_num": "string",
        "issue_dt": "timestamp_ntz",
        "car_plate_num": "string",
        "work_start_dt": "timestamp_ntz",
        "work_end_dt": "timestamp_ntz",
        "driver_pers_num": "string",
    },
    audit=_RUN_AUDIT_COLUMNS,
    searched_by=("work_start_dt", "work_end_dt"),
)
FACT_RIDES = TableSpec(
    "fact_rides",
    {
        "ride_id": "bigint",
        "point_from_txt": "string",
        "point_to_txt": "string",
        "distance_val": "double",
        "price_amt": "decimal(12,2)",
        "client_phone_num": "string",
        "driver_pers_num": "string",
        "car_plate_num": "string",
        "ride_arrival_dt": "timestamp_ntz",
        "ride_start_dt": "timestamp_ntz",
        "ride_end_dt": "timestamp_ntz",
    },
    audit=_RUN_AUDIT_COLUMNS,
    partition_by=week_start("ride_arrival_dt"),
    searched_by=("ride_start_dt",),
    gathered=False,
)
FACT_PAYMENTS = TableSpec(
    "fact_payments",
    {"transaction_id": "bigint", **PAYMENT_FIELDS},
    audit=_RUN_AUDIT_COLUMNS,
    partition_by=week_start("transaction_dt"),
    gathered=False,
)

REP_DRIVERS_VIOLATIONS = TableSpec(
    "rep_drivers_violations",
    {
        "personnel_num": "string",
        "ride": "bigint",
        "speed": "double",
        "violations_cnt": "bigint",
    },
    audit=_RUN_AUDIT_COLUMNS,
)
REP_DRIVERS_PAYMENTS = TableSpec(
    "rep_drivers_payments",
    {
        "driver_pers_num": "string",
        "report_dt": "date",
        "personnel_num": "string",
        "last_name": "string",
        "first_name": "string",
        "middle_name": "string",
        "card_num": "string",
        "amount": MONEY_TOTAL_TYPE,
    },
    audit=_RUN_AUDIT_COLUMNS,
)
REP_DRIVERS_OVERTIME = TableSpec(
    "rep_drivers_overtime",
    {
        "personnel_num": "string",
        "start_dt": "timestamp_ntz",
        "work_time": "string",
        "work_seconds": "bigint",
    },
    audit=_RUN_AUDIT_COLUMNS,
)
REP_CLIENTS_HIST = TableSpec(
    "rep_clients_hist",
    {
        "client_id": "bigint",
        "phone_num": "string",
        "rides_cnt": "bigint",
        "cancelled_cnt": "bigint",
        "spent_amt": MONEY_TOTAL_TYPE,
        "debt_amt": MONEY_TOTAL_TYPE,
        "start_dt": "timestamp_ntz",
        "end_dt": "timestamp_ntz",
        "deleted_flag": "string",
    },
)

WAYBILL_REJECTS = TableSpec(
    "waybill_rejects",
    {
        "file_name": "string",
        "landed_dt": "timestamp_ntz",
        "reason": "string",
        "valid_cnt": "bigint",
        "invalid_cnt": "bigint",
    },
    audit={"xml_text": "string", **_RUN_AUDIT_COLUMNS},
    partition_by="run_no",
)
PAYMENT_REJECTS = TableSpec(
    "payment_rejects",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
        "reason": "string",
    },
    audit=_RUN_AUDIT_COLUMNS,
    partition_by="run_no",
)
