"""Ride jobs against their reference SQL on the sf0.01 tables."""

import pytest

from eventide.plans import rides as plans
from tests.oracle import assert_same_rows, duck

CASES = [
    (plans.trip_release_job, plans.TRIP_RELEASE_SQL),
    (plans.double_booked_taxis, plans.DOUBLE_BOOKED_TAXIS_SQL),
    (plans.fleet_occupancy_hourly, plans.FLEET_OCCUPANCY_HOURLY_SQL),
    (plans.ride_cleansing_job, plans.RIDE_CLEANSING_SQL),
    (plans.enrich_ride_cells, plans.RIDE_CELLS_SQL),
    (plans.city_rides_by_cell, plans.CITY_RIDE_CELLS_SQL),
    (plans.ride_durations, plans.RIDE_DURATIONS_SQL),
    (plans.longest_ride_by_cell, plans.LONGEST_RIDE_BY_CELL_SQL),
    (plans.cell_enrichment_job, plans.RUNNING_LONGEST_RIDE_SQL),
    (plans.geofence_summary, plans.GEOFENCE_SUMMARY_SQL),
    (plans.pickups_by_cell, plans.PICKUPS_BY_CELL_SQL),
    (plans.cell_pickup_map, plans.CELL_PICKUP_MAP_SQL),
    (plans.cell_to_cell_flows, plans.CELL_TO_CELL_FLOWS_SQL),
    (plans.ride_distances, plans.RIDE_DISTANCES_SQL),
    (plans.rides_near_point, plans.RIDES_NEAR_POINT_SQL),
    (plans.ride_directions, plans.RIDE_DIRECTIONS_SQL),
    (plans.hourly_city_demand, plans.HOURLY_CITY_DEMAND_SQL),
    (plans.implausible_rides, plans.IMPLAUSIBLE_RIDES_SQL),
    (plans.driver_event_counts, plans.DRIVER_EVENT_COUNTS_SQL),
    (plans.ride_count_job, plans.RIDE_COUNT_SQL),
    (plans.ride_event_order, plans.RIDE_EVENT_ORDER_SQL),
    (plans.driver_shifts, plans.DRIVER_SHIFTS_SQL),
    (plans.unmatched_ride_events, plans.UNMATCHED_RIDE_EVENTS_SQL),
    (plans.upsert_trips, plans.UPSERT_TRIPS_SQL),
    (plans.long_ride_alerts_job, plans.LONG_RIDE_ALERTS_SQL),
    (plans.long_rides_by_driver, plans.LONG_RIDES_BY_DRIVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ride_job_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ride_job_matches_sql_on_odd_rows(spark, job, sql):
    from tests.conftest import data_root
    import os
    odd = os.path.join(data_root(), "odd")
    assert_same_rows(job(spark, odd), duck(odd), sql)
