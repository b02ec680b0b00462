"""Parse JSON landing files into listings, recording a status for every line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.json_text import parse_json_object
from shelfwatch.operators.sizes import repartition_small_input
from shelfwatch.plans.intake.listings import LISTING_COLUMNS, validate_records
from shelfwatch.schemas import RECORD, RECORD_KEYS


def classify_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a ``status``: ``blank``, ``corrupt`` (not a single JSON object), ``invalid`` or ``valid``.

    Valid lines populate the listing columns. All other lines keep their ``json_text`` and get a ``reason``.
    Lines read from a directory also keep their source ``file``.
    """
    field_exprs = [
        f"object.{key} AS {name}"
        for key, name in zip(RECORD_KEYS, RECORD.names, strict=True)
    ]
    parsed = repartition_small_input(lines).withColumn(
        "object", parse_json_object(F.col("json_text"), RECORD_KEYS)
    )
    records = parsed.selectExpr("*", *field_exprs)
    status_sql = r"""
        CASE WHEN NOT json_text RLIKE r'[^\x00-\x20]' THEN 'blank'
             WHEN object IS NULL THEN 'corrupt'
             WHEN reason IS NOT NULL THEN 'invalid'
             ELSE 'valid'
        END"""
    return (
        validate_records(records)
        .withColumn("status", F.expr(status_sql))
        .withColumn(
            "listing",
            F.expr(f"if(status = 'valid', struct({', '.join(LISTING_COLUMNS)}), NULL)"),
        )
        .selectExpr(
            "batch_id",
            "line_no",
            "status",
            "listing.*",
            "if(status IN ('blank', 'corrupt'), status, reason) AS reason",
            "if(status = 'valid', NULL, json_text) AS json_text",
            "file" if "file" in lines.columns else "string(NULL) AS file",
        )
    )
