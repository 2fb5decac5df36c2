"""Column expressions. All run in generated JVM code, with or without ANSI mode, in any time zone."""
