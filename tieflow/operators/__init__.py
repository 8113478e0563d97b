"""Graph operators: functions that take DataFrames, a ``Network`` or a ``PropertyGraph`` and return DataFrames."""
