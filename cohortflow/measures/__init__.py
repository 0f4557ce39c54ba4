"""Quality measure definitions and a registry for looking them up by name and version."""
