"""Column expressions: event defaults, time parsing, severity levels and the
document filter language."""
