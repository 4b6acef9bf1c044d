"""Input table schemas, with batch and streaming readers.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablewarden.runtime.files import escape_glob

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIME = TimestampNTZType()

FILES_PER_BATCH = 10_000


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "customer_staging": build_schema(
        ingest_seq=BIGINT,
        batch_no=INT,
        customer_id=TEXT,
        full_name=TEXT,
        email=TEXT,
        phone=TEXT,
        birth_date=TEXT,
        registered_on=TEXT,
        gender=TEXT,
        status=TEXT,
    ),
    "customer_master": build_schema(
        customer_id=BIGINT,
        full_name=TEXT,
        email=TEXT,
        phone=TEXT,
        birth_date=DATE,
        registered_on=DATE,
        gender=TEXT,
        status=TEXT,
    ),
    "students": build_schema(student_id=BIGINT, full_name=TEXT, department=TEXT),
    "books": build_schema(book_id=BIGINT, title=TEXT, author=TEXT),
    "loans": build_schema(
        loan_id=BIGINT, student_id=BIGINT, book_id=BIGINT, borrowed_on=DATE
    ),
    "library_changes": build_schema(
        change_seq=BIGINT,
        commit_ts=TIME,
        archived_at=TIME,
        table_name=TEXT,
        op=TEXT,
        student_id=BIGINT,
        book_id=BIGINT,
        loan_id=BIGINT,
        full_name=TEXT,
        department=TEXT,
        title=TEXT,
        author=TEXT,
        borrowed_on=DATE,
    ),
    "retail_raw": build_schema(
        invoice_no=TEXT,
        stock_code=TEXT,
        quantity=INT,
        unit_price=DecimalType(10, 3),
        customer_id=BIGINT,
        country=TEXT,
        invoiced_at=TIME,
    ),
    "retail_accounts": build_schema(
        account_seq=BIGINT, customer_id=BIGINT, card_number=TEXT, plain_password=TEXT
    ),
    "backup_runs": build_schema(
        run_id=BIGINT,
        database_name=TEXT,
        backup_type=TEXT,
        started_at=TIME,
        ended_at=TIME,
        exit_code=INT,
        target_path=TEXT,
        file_size_kb=BIGINT,
        console_output=TEXT,
    ),
    "taxi_trips": build_schema(
        trip_id=BIGINT,
        pickup_datetime=TIME,
        passenger_count=INT,
        trip_duration=INT,
        upload_mode=TEXT,
    ),
    "db_objects": build_schema(
        object_name=TEXT,
        object_kind=TEXT,
        parent_name=TEXT,
        depends_on=ArrayType(TEXT),
        size_bytes=BIGINT,
        acl_history=ArrayType(
            build_schema(verb=TEXT, role_name=TEXT, privilege_name=TEXT)
        ),
    ),
    "statement_log": build_schema(
        statement_id=BIGINT,
        logged_at=TIME,
        role_name=TEXT,
        session_customer=TEXT,
        command_tag=TEXT,
        object_name=TEXT,
        statement_text=TEXT,
        bound_value=TEXT,
        indexes_used=ArrayType(TEXT),
        duration_us=BIGINT,
        rows_touched=BIGINT,
    ),
    "search_log": build_schema(
        statement_id=BIGINT,
        logged_at=TIME,
        role_name=TEXT,
        session_customer=TEXT,
        statement_text=TEXT,
        bound_value=TEXT,
    ),
    "stored_backups": build_schema(
        backup_id=BIGINT,
        branch_name=TEXT,
        backup_type=TEXT,
        base_backup_id=BIGINT,
        taken_at=TIME,
        finished_at=TIME,
        manifest=ArrayType(
            build_schema(table_name=TEXT, row_count=BIGINT, digest=DecimalType(38, 0))
        ),
    ),
    "stored_backup_rows": build_schema(
        backup_id=BIGINT,
        table_name=TEXT,
        row_id=BIGINT,
        change_kind=TEXT,
        full_name=TEXT,
        department=TEXT,
        title=TEXT,
        author=TEXT,
        student_id=BIGINT,
        book_id=BIGINT,
        borrowed_on=DATE,
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream using its declared schema.

    A backlog is processed ``files_per_batch`` files at a time, so a restart repeats at most one micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{name}.parquet}}")
