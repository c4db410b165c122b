"""Pure DataFrame -> DataFrame operators built from native column expressions."""
