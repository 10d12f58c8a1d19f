"""Jobs: functions of (spark, tables folder) that read the shipped tables and run a whole analysis."""
