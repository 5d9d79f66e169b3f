import duckdb

from linernotes.definitions import build_sql


def get_reference_rows(data_dir, name):
    """Run a reference SQL query on the documents in `data_dir` and return the sorted rows."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return sorted(conn.sql(build_sql(name)).fetchall())
