"""Output sinks: tables overwritten per subject, tables upserted by key, and files with exact names."""
