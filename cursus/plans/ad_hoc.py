"""Ad hoc Spark SQL queries over the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cursus.model.tables import WAREHOUSE_TABLES
from cursus.sources.tables import Source, open_tables

FIELD_RANKING_QUERY = """
WITH listed AS (
    SELECT i.code, i.name, i.academy, f.field_id, f.label AS field, p.level, p.label,
           a.access_rate, a.admitted, a.applications, a.year
    FROM programme p
    JOIN study_field f USING (field_id)
    JOIN institution i USING (institution_id)
    JOIN admission a USING (programme_id)
    WHERE a.year = :year
      AND (coalesce(:field, '') = '' OR f.label = :field)
      AND a.access_rate > 0 AND a.applications > 10
      AND p.label <> 'Non renseigne' AND f.label <> 'Autre' AND p.level <> 'Autre'
    ORDER BY a.access_rate, i.code, p.label
    LIMIT :limit
)
SELECT left(name, 60) AS institution, academy, field, level, left(label, 80) AS programme,
       double(access_rate) AS access_rate, admitted, applications,
       bigint(rank() OVER (PARTITION BY field_id ORDER BY access_rate)) AS selectivity_rank, year
FROM listed
ORDER BY access_rate, code, label
"""
FIELD_RANKING_PARAMETERS = {"year": 2022, "field": "Droit et institutions", "limit": 50}


def warehouse_query(
    spark: SparkSession,
    source: Source,
    *,
    query: str = FIELD_RANKING_QUERY,
    parameters: Mapping[str, object] = FIELD_RANKING_PARAMETERS,
) -> DataFrame:
    """Run a ``SELECT`` over the warehouse tables; by default, one field's selectivity ranking.

    ``:name`` parameters are bound, never interpolated into the SQL. Table names are scoped to this
    query, so session views are unaffected, and all resolve to the same warehouse version.
    """
    tables = open_tables(spark, source)
    query_tables = {
        name: tables[name].select(*model.columns)
        for name, model in WAREHOUSE_TABLES.items()
        if name in tables
    }
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in query_tables)
    body = query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{body}\n)", dict(parameters), **query_tables)
