"""General-purpose Spark utilities: size checks, salting, ranking and scratch tables."""
