"""Catalog views that expose a versioned table's current rows to any SQL reader."""

import zlib

from hustings.sinks.versioned import COMMITS_DIR, VersionedTable


def register_table_view(table: VersionedTable, name: str) -> None:
    """Register ``name`` as a persistent view that tracks the table's latest committed version.

    The view reads two external tables, one over all data files and one over the commit markers, so
    writes need no catalog update. A session caches file listings when it first reads the view. To
    see other sessions' writes, a long-lived session needs ``REFRESH TABLE`` on both tables, or
    ``spark.sql.metadataCacheTTLSeconds``.
    """
    spark, schema = table.spark, table.file_schema
    suffix = f"{zlib.crc32((table.identity() + schema.toDDL()).encode()):08x}"
    files_table = quote_identifier(f"{name}_files_{suffix}")
    commits_table = quote_identifier(f"{name}_commits_{suffix}")
    for external_table, columns, file_format, path in (
        (
            commits_table,
            "snapshot INT, batch INT",
            "json",
            f"{table.uri}/{COMMITS_DIR}",
        ),
        (files_table, schema.toDDL(), "parquet", table.uri),
    ):
        storage_clause = f"USING {file_format} LOCATION {quote_literal(path)}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({columns}) {storage_clause}"
        )
    # Resolve commits first, so the later data file listing includes every listed commit's files.
    spark.sql(f"""CREATE OR REPLACE VIEW {quote_identifier(name)} AS
            WITH latest AS (
                SELECT * FROM {commits_table} WHERE snapshot = (SELECT max(snapshot) FROM {commits_table}))
            SELECT * EXCEPT (snapshot, batch) FROM {files_table}
            WHERE snapshot = (SELECT max(snapshot) FROM {commits_table})
              AND array_contains((SELECT collect_list(batch) FROM latest), batch)""")


def quote_literal(text: str) -> str:
    """Quote a string as a SQL literal, for use where bind parameters are not supported."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def quote_identifier(name: str) -> str:
    """Quote a name, optionally dot-qualified, as a SQL identifier."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))
