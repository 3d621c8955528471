"""The model registry, model dependencies, and the builds that publish and validate models."""
