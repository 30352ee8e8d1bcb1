"""Plans that must not read or convert more than a job needs."""

from __future__ import annotations

from millrace.plans import cars


def test_only_the_used_field_of_a_car_is_converted(spark, sf0001):
    plan = cars.car_names(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Name" in plan and "Horsepower" not in plan and "Weight_in_lbs" not in plan
