"""Bronze readers, landing writers and the table store."""
