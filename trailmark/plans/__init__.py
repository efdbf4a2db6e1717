"""The named jobs: functions of (spark, data_dir) returning a DataFrame."""
