"""Column functions for text, local times and geographic coordinates, composed from Spark built-ins."""
