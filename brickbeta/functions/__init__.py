"""Column expressions that use only built-in Spark functions, safe under ANSI mode and in any session time zone."""
