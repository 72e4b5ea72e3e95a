SELECT *, {age_group age} AS age_group FROM {result customer_ages}
