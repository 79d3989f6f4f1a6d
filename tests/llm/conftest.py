from hypothesis import HealthCheck, settings

# Use deterministic examples and disable timing checks so that tests are not flaky under load.
settings.register_profile(
    "steady",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")
