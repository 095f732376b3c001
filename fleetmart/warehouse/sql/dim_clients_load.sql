SELECT * EXCLUDE (version_no, landed_dt) FROM ${client_versions}
