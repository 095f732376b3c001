WITH fact_rides AS ${fact_rides_load}
SELECT * FROM ${violations}
