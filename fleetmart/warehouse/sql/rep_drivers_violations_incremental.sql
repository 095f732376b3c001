WITH fact_rides AS ${fact_rides_incremental}
SELECT v.*, run_no FROM ${violations} v JOIN fact_rides ON ride = ride_id
