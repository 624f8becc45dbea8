"""Output sinks. All writes are idempotent, and existing files are never modified or deleted."""
