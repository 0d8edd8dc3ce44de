"""Web log jobs: date lists per device and host, monthly activity arrays and user engagement."""
