"""API request size validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userlake.sources.api_json import HTTP_OK

# The API's default and maximum request sizes, and the status code and error messages for rejected requests.
DEFAULT_REQUEST_SIZE = 10
MAX_REQUEST_SIZE = 1000
HTTP_BAD_REQUEST = 400
TOO_FEW_RECORDS_MESSAGE = "O número de registros deve ser maior que 0"
TOO_MANY_RECORDS_MESSAGE = "O número máximo de registros é {limit}"


def validate_requests(requests: DataFrame, limit: int = MAX_REQUEST_SIZE) -> DataFrame:
    """Add ``n_asked``, ``status_code``, ``detail`` (the rejection reason) and ``n_granted`` to each request.

    Requests for more than ``limit`` users are rejected rather than capped.
    """
    requested_count = F.coalesce("n_users", F.lit(DEFAULT_REQUEST_SIZE))
    is_valid = requested_count.between(1, limit)
    return requests.withColumns(
        {
            "n_asked": requested_count,
            "status_code": F.when(is_valid, HTTP_OK).otherwise(HTTP_BAD_REQUEST),
            "detail": F.when(requested_count < 1, TOO_FEW_RECORDS_MESSAGE).when(
                requested_count > limit, TOO_MANY_RECORDS_MESSAGE.format(limit=limit)
            ),
            "n_granted": F.when(is_valid, requested_count).otherwise(0),
        }
    )
