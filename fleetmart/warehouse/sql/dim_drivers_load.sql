SELECT * EXCLUDE (version_no, landed_dt) FROM ${driver_versions}
