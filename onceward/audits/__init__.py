"""Audits that validate topics against their sources, journals and logs. See ``plans.history`` for the inputs."""
