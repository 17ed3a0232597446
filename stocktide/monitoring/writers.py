"""Detect the write conflicts behind serialization errors and assign job pools to prevent them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.monitoring.statements import get_first_failures, assemble_statement_texts
from stocktide.operators.components import connected_components
from stocktide.operators.intervals import count_overlaps
from stocktide.operators.joins import join_dimension
from stocktide.operators.lineage import materialize

# Matches write statements and captures the target table name.
_WRITE_PATTERN = (
    r'(?i)\A\s*(?:insert\s+into|update|delete\s+from|merge\s+into|copy)\s+([\w."]+)'
)


def find_write_statements(statements: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the statements that write to a table, with the table name as ``target_table``."""
    table_name = F.regexp_extract("full_sql", _WRITE_PATTERN, 1)
    targets = (
        assemble_statement_texts(chunks)
        .filter(table_name != "")
        .select(
            "query_id", F.lower(F.replace(table_name, F.lit('"'))).alias("target_table")
        )
    )
    return statements.join(targets, "query_id")


def find_write_conflicts(
    statements: DataFrame, chunks: DataFrame, errors: DataFrame
) -> DataFrame:
    """For each failed write, count concurrent writes to its table and identify the earliest."""
    statement_times = statements.select("query_id", "job_name", "starttime", "endtime")
    writes = materialize(find_write_statements(statement_times, chunks))
    overlaps = count_overlaps(
        writes, "target_table", "query_id", "starttime", "endtime"
    )
    return (
        writes.join(get_first_failures(errors), "query_id", "left_semi")
        .join(overlaps, "query_id")
        .select(
            "query_id",
            "job_name",
            "target_table",
            F.col("overlaps").alias("rivals"),
            F.col("first_overlap").alias("first_rival_id"),
        )
    )


def assign_job_pools(statements: DataFrame, chunks: DataFrame) -> DataFrame:
    """Group jobs into the smallest pools that keep all writers of each table together.

    Running one job at a time per pool prevents write conflicts between jobs. Each pool is named
    after its first job in alphabetical order.
    """
    scheduled = statements.filter("job_name is not null")
    targets = materialize(
        find_write_statements(scheduled, chunks)
        .select("job_name", "target_table")
        .distinct()
    )
    # An edge from each writer to its table's lead job connects them without generating all pairs.
    lead_jobs = targets.groupBy("target_table").agg(F.min("job_name").alias("lead_job"))
    edges = join_dimension(targets, lead_jobs, "target_table")
    components = connected_components(edges, "job_name", "lead_job").toDF(
        "job_name", "pool_name"
    )

    jobs = (
        edges.groupBy("job_name")
        .agg(F.count_if(F.col("job_name") == F.col("lead_job")).alias("tables_led"))
        .join(components, "job_name", "left")
        .withColumn("pool_name", F.coalesce("pool_name", "job_name"))
    )
    pool_sizes = jobs.groupBy("pool_name").agg(
        F.count("*").alias("pool_jobs"), F.sum("tables_led").alias("pool_tables")
    )
    assignments = join_dimension(jobs, pool_sizes, "pool_name")
    return assignments.select("job_name", "pool_name", "pool_jobs", "pool_tables")
