"""DataFrame -> DataFrame operators over all tracks at once."""
