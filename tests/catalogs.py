"""Test helper for simulating a new session with an empty catalog."""


def unregister_tables(spark, *schemas):
    """Drop the given schemas' tables and views from the catalog, leaving their data files in place."""
    for schema in schemas:
        views = {
            view.viewName
            for view in spark.sql(f"SHOW VIEWS IN {schema}")
            .filter("NOT isTemporary")
            .collect()
        }
        for table in (
            spark.sql(f"SHOW TABLES IN {schema}").filter("NOT isTemporary").collect()
        ):
            spark.sql(
                f"DROP {'VIEW' if table.tableName in views else 'TABLE'} {schema}.{table.tableName}"
            )
