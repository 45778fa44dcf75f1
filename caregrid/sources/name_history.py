"""Read and parse saved responses from the name-history service, which resolves retired drug IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, when

from caregrid.functions.columns import fill_null
from caregrid.functions.json_text import is_valid_json, parse_json_lenient
from caregrid.operators.rows import union_all
from caregrid.sources.files import HadoopFolder, literal_path, read_whole_files

_RESPONSES_SCHEMA = "rxcui string, payload string"
_RESPONSE_TYPE = (
    "struct<rxcuiStatusHistory: struct<attributes: struct<name: string, tty: string>>>"
)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the requested ``rxcui`` and the ``payload`` of each saved response.

    Each response is a UTF-8 file named ``<rxcui>.json``. Since millions of small files are slow to
    read, responses may also be compacted into Parquet files with these two columns in the
    ``bundles`` subfolder. The result is empty if ``folder`` does not exist.
    """
    response_dir = HadoopFolder(spark, folder)
    dfs = [spark.createDataFrame([], _RESPONSES_SCHEMA).limit(0)]
    if response_dir.holds(""):
        files_df = read_whole_files(spark, [response_dir.path], "*.json")
        rxcui = regexp_replace("name", r"\.json$", "")
        dfs.append(files_df.select(rxcui, "text").toDF("rxcui", "payload"))
    if response_dir.holds("bundles"):
        dfs.append(
            spark.read.schema(_RESPONSES_SCHEMA).parquet(
                literal_path(response_dir.path_of("bundles"))
            )
        )
    return union_all(dfs)


def parse_drug_names(responses_df: DataFrame) -> DataFrame:
    """Parse each response into ``response_status``, ``drug_name`` and ``tty``.

    The status is 'bad' if the payload is not fully valid JSON, 'unnamed' if the name is missing or
    empty, and 'named' otherwise. Only bad responses retain their payload, for debugging.
    """
    attributes = parse_json_lenient("payload", _RESPONSE_TYPE)["rxcuiStatusHistory"][
        "attributes"
    ]
    parsed_df = responses_df.withColumns(
        {"valid": is_valid_json("payload"), "found": attributes}
    )
    has_name = col("valid") & (col("found.name") != "")
    status = when(has_name, "named").when(col("valid"), "unnamed").otherwise("bad")
    return parsed_df.select(
        "rxcui",
        status.alias("response_status"),
        when(has_name, col("found.name")).alias("drug_name"),
        when(has_name, fill_null("found.tty", "")).alias("tty"),
        when(~col("valid"), col("payload")).alias("payload"),
    )
