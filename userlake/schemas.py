"""Schemas for input records and tables.

There are two unrelated user datasets: Portuguese records from the API and English records from the
daily CSV feed. Column names match the source systems.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


API_USER_SCHEMA = StructType(
    _fields(
        id=LongType(),
        nome=StringType(),
        email=StringType(),
        cidade=StringType(),
        salario=DoubleType(),
        data_cadastro=StringType(),
    )
)

DAILY_USER_SCHEMA = StructType(
    _fields(
        name=StringType(),
        email=StringType(),
        age=IntegerType(),
        gender=StringType(),
        location=StringType(),
        registration_date=DateType(),
    )
)

TABLE_SCHEMAS = {
    "raw_users": StructType(
        _fields(record_id=LongType())
        + API_USER_SCHEMA.fields
        + _fields(fetched_at=TimestampType(), arrived_at=TimestampType())
    ),
    "api_responses": StructType(
        _fields(
            response_id=LongType(),
            fetched_at=TimestampType(),
            status_code=IntegerType(),
            body=StringType(),
        )
    ),
    "api_requests": StructType(
        _fields(
            request_id=LongType(), requested_at=TimestampType(), n_users=IntegerType()
        )
    ),
    "daily_batches": StructType(
        _fields(batch_id=LongType(), run_date=DateType(), n_users=IntegerType())
    ),
    "daily_runs": StructType(
        _fields(
            run_id=LongType(),
            scheduled_date=DateType(),
            attempt=IntegerType(),
            uploaded_at=TimestampType(),
        )
    ),
    "daily_users": StructType(_fields(run_id=LongType()) + DAILY_USER_SCHEMA.fields),
    "landing_files": StructType(
        _fields(
            file_id=LongType(),
            run_date=DateType(),
            arrived_at=TimestampType(),
            csv_text=StringType(),
        )
    ),
    "vocabulary": StructType(
        _fields(word_id=LongType(), kind=StringType(), word=StringType())
    ),
    "cities": StructType(
        _fields(city_id=LongType(), city_name=StringType(), state_code=StringType())
    ),
}
