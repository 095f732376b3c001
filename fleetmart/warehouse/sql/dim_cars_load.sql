SELECT * EXCLUDE (version_no, landed_dt) FROM ${car_versions}
