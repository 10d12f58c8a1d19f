from tests.conftest import odd, sf001, sf0001, spark

__all__ = ["odd", "sf001", "sf0001", "spark"]
