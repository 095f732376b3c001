"""Numeric expressions."""

# Data type of all monetary totals.
MONEY_TOTAL_TYPE = "decimal(22,2)"


def finite_or_null(number: str) -> str:
    """Return `number`, or null if it is NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def to_money_total(amount: str) -> str:
    """Cast `amount` to `MONEY_TOTAL_TYPE`, replacing null with 0."""
    return f"CAST(coalesce({amount}, 0) AS {MONEY_TOTAL_TYPE})"


def speed_kmh(distance_km: str, seconds: str) -> str:
    """Return the average speed in km/h, or null if the duration is zero or the distance is not finite."""
    return (
        f"(try_divide({finite_or_null(distance_km)}, CAST({seconds} AS double)) * 3600)"
    )
