"""Table schemas, column roles, validation rules and features for the disease case recaps dataset.

Village offices report monthly counts of people monitored (``odp``), patients under supervision (``pdp``) and
confirmed cases (``positif``), who are in hospital (``dirawat``), recovered (``sembuh``) or dead (``meninggal``).
The location hierarchy is province (``provinsi``), city (``kota``), district (``kecamatan``), village (``kelurahan``).

Only this module and ``tabprep.queries`` reference these column names. To support another dataset, add a similar module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tabprep.functions.values import safe_ratio, weighted_sum
from tabprep.operators.groups import GroupComparison
from tabprep.operators.validate import RuleSet, any_violation_expr
from tabprep.plans.features import FeatureSpec, RiskFeatures, StatisticalFeatures
from tabprep.roles import Roles
from tabprep.sources.filesystem import (
    escape_glob,
    exists,
    find,
    is_folder,
    require_path,
)
from tabprep.sources.records import CSV_FILES, read_records, split_records

ROW_ID = "row_id"
PERIOD = "periode_data"
DISTRICT = "nama_kecamatan"
REMARK = "keterangan"
KEYS = (PERIOD, "id_kel", "nama_kelurahan", DISTRICT)
LOCATION_COLUMNS = ("id_kel", "nama_provinsi", "nama_kota", DISTRICT, "nama_kelurahan")
CATEGORIES = ("nama_provinsi", "nama_kota")
OUTCOMES = ("positif", "sembuh", "meninggal")
FOLLOW_UPS = (
    "odp_proses",
    "odp_selesai",
    "pdp_proses",
    "pdp_selesai",
    "otg_proses",
    "otg_selesai",
)

# Each tuple lists a total column followed by its component columns.
COUNT_FAMILIES = {
    "monitored": ("odp", "proses_pemantauan", "selesai_pemantauan"),
    "supervised": ("pdp", "masih_dirawat", "pulang_dan_sehat"),
    "confirmed": ("positif", "dirawat", "sembuh", "meninggal", "self_isolation"),
}
COUNTS = tuple(column for family in COUNT_FAMILIES.values() for column in family)

INDICATORS = (
    *("population", "households", "area_km2", "density"),
    *("median_age", "elderly_share", "child_pct"),
    *(
        "income_index",
        "poverty_pct",
        "persons_per_room",
        "commuter_pct",
        "mobility_change",
    ),
    *("markets", "clinics", "hospital_beds", "health_workers", "hospital_km"),
    *("tests_done", "contacts_traced", "mask_pct"),
    *("rainfall_mm", "northing_m", "aid_budget", "form_version"),
)
VILLAGE_FEATURES = OUTCOMES + INDICATORS


def _make_fields(data_type: type, *names: str) -> list[StructField]:
    return [StructField(name, data_type()) for name in names]


_RECAP_FIELDS = (
    _make_fields(LongType, PERIOD)
    + _make_fields(StringType, *LOCATION_COLUMNS)
    + _make_fields(LongType, *COUNTS)
    + _make_fields(StringType, REMARK)
)

# Schema of a recap record in the source files.
RECAP_SCHEMA = StructType(_RECAP_FIELDS)

TABLES = {
    "case_recaps": StructType(_make_fields(LongType, ROW_ID) + _RECAP_FIELDS),
    "monitoring_recaps": StructType(
        _make_fields(LongType, PERIOD)
        + _make_fields(StringType, "id_kel", DISTRICT, "nama_kelurahan")
        + _make_fields(LongType, "odp", *FOLLOW_UPS, *COUNT_FAMILIES["confirmed"])
        + _make_fields(StringType, REMARK)
    ),
    "recap_files": StructType(
        _make_fields(LongType, "file_id")
        + _make_fields(StringType, "file_name")
        + _make_fields(TimestampNTZType, "delivered_at")
        + _make_fields(StringType, "content")
    ),
    "recap_feed": StructType(
        _make_fields(LongType, "report_id")
        + _make_fields(TimestampNTZType, "reported_at", "received_at")
        + _RECAP_FIELDS
    ),
    "village_indicators": StructType(
        _make_fields(LongType, ROW_ID)
        + _make_fields(StringType, "id_kel", DISTRICT)
        + _make_fields(LongType, *OUTCOMES)
        + _make_fields(DoubleType, *INDICATORS)
    ),
}

RECAP_ROLES = Roles(
    ROW_ID, KEYS, measures=OUTCOMES, targets=OUTCOMES, remarks=(REMARK,)
)
MONITORING_ROLES = Roles(
    None, KEYS, measures=OUTCOMES + FOLLOW_UPS, targets=OUTCOMES, remarks=(REMARK,)
)
VILLAGE_ROLES = Roles(ROW_ID, ("id_kel", DISTRICT), measures=OUTCOMES, targets=OUTCOMES)

EXPECTED_TYPES = {
    **dict.fromkeys(KEYS, StringType),
    **dict.fromkeys((PERIOD, *OUTCOMES, *FOLLOW_UPS), IntegralType),
}

RULES = RuleSet(
    non_negative=OUTCOMES + FOLLOW_UPS,
    sums=(
        ("odp", ("odp_proses", "odp_selesai")),
        ("odp", ("proses_pemantauan", "selesai_pemantauan")),
    ),
    upper_bounds=(("positif", ("dirawat", "sembuh", "meninggal")),),
)

DISTRICT_COMPARISON = GroupComparison(
    group=DISTRICT,
    measure="positif",
    prefix="kecamatan_positif",
    ratio="positif_vs_kecamatan_mean",
)

FEATURES = FeatureSpec(
    risk=RiskFeatures(
        rates={
            "total_kasus": "positif",
            "recovery_rate": safe_ratio("sembuh", "positif"),
            "mortality_rate": safe_ratio("meninggal", "positif"),
            "active_cases": "dirawat",
        },
        score="risk_score",
        score_inputs=("positif", "mortality_rate", "active_cases"),
    ),
    statistical=StatisticalFeatures(
        comparison=DISTRICT_COMPARISON,
        percentiles=OUTCOMES,
        # Each case has weight 1, plus 3 for a death or 1.5 for an unresolved case (neither recovered nor dead).
        indexes={
            "case_burden": weighted_sum(
                {"positif": 1 + 1.5, "sembuh": -1.5, "meninggal": 3 - 1.5}
            )
        },
    ),
    codes=CATEGORIES,
    one_hot=CATEGORIES,
    optional_inputs={"dirawat": "bigint", **dict.fromkeys(CATEGORIES, "string")},
)


def build_quality_flag_exprs(df: DataFrame) -> dict[str, str]:
    """Build a SQL predicate for each type of rule violation, keyed by the flag name used in reports."""
    rules = RULES.rules_for(df)
    return {
        "negative_measure": any_violation_expr(rules, "non_negative"),
        "odp_mismatch": any_violation_expr(rules, "sum_equals"),
        "parts_exceed_total": any_violation_expr(rules, "parts_within_total"),
    }


def table_path(data_dir: str, name: str) -> str:
    """Return the path of one of ``TABLES`` under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, declared: bool = True
) -> DataFrame:
    """Read one of ``TABLES`` with its declared schema. Pass ``declared=False`` to inspect the files' own schema."""
    path = table_path(data_dir, name)
    require_path(spark, path)
    return (spark.read.schema(TABLES[name]) if declared else spark.read).parquet(
        escape_glob(path)
    )


def is_csv_source(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file, or a directory with CSV files and no ``recap_files`` table."""
    require_path(spark, path)
    if not is_folder(spark, path):
        return True
    return not exists(spark, table_path(path, "recap_files")) and bool(
        find(spark, path, CSV_FILES)
    )


def read_deliveries(
    spark: SparkSession, path: str, width: int | None = len(RECAP_SCHEMA)
) -> DataFrame:
    """Read records from a single file, or from a directory's ``recap_files`` table, falling back to its CSV files."""
    if is_csv_source(spark, path):
        return read_records(spark, path, width)
    return split_records(read_table(spark, path, "recap_files"))
