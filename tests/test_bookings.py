"""Corrections, room moves, free rooms, estimates and lossless landing. All rows are
made up for the tests."""

import datetime as dt
import os
import random

from posada.operators.bookings import free_room_periods, reassign_double_bookings
from posada.operators.corrections import CORRECTIONS_FILE, current_reservations, reservation_versions, reservations_to_review
from posada.operators.reservations import RESERVATION_COLUMNS
from posada.plans.estimates import forecast_arrivals, medians_without_own
from posada.plans.jobs import land_reservations
from posada.plans.kitchen import monthly_revenue, prices_on

DAY = dt.date(2024, 1, 1)
STAYS = "reservation_id long, room_id long, arrival_date date, departure_date date, hotel_id long, room_type string"


def reservation(number, nights, file):
    return (number, 7, DAY, DAY + dt.timedelta(nights), "Deluxe", "Vegano", 5, 2, None, file)


def test_corrections_decide_and_the_undecidable_go_to_review(spark):
    rows = [reservation(1, 2, "a"), reservation(1, 2, "b"),                                # the same twice
            reservation(2, 2, "a"), reservation(2, 3, CORRECTIONS_FILE),                   # corrected
            reservation(3, 2, "a"), reservation(3, 3, "b"),                                # two versions
            reservation(4, 2, "a"), reservation(4, 3, CORRECTIONS_FILE), reservation(4, 4, CORRECTIONS_FILE)]
    schema = ", ".join(f"{c} {'date' if 'date' in c else 'string' if c[-2:] != 'id' else 'long'}" for c in RESERVATION_COLUMNS)
    for given in (rows, rows[::-1] + rows[:1]):
        versions = reservation_versions(spark.createDataFrame(given, schema))
        current = {r.reservation_id: ((r.departure_date - DAY).days, r.corrected) for r in current_reservations(versions).collect()}
        assert current == {1: (2, False), 2: (3, True)}
        review = sorted((r.reservation_id, (r.departure_date - DAY).days, r.candidate) for r in reservations_to_review(versions).collect())
        assert review == [(3, 2, True), (3, 3, True), (4, 2, False), (4, 3, True), (4, 4, True)]


def test_versions_need_one_shuffle(spark):
    schema = ", ".join(f"{c} {'date' if 'date' in c else 'string' if c[-2:] != 'id' else 'long'}" for c in RESERVATION_COLUMNS)
    versions = reservation_versions(spark.createDataFrame([reservation(1, 2, "a")], schema))
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def random_stays(spark, n, rooms):
    rng = random.Random(n)
    stays = []
    for number in rng.sample(range(10 * n), n):
        arrival = DAY + dt.timedelta(rng.randrange(40))
        stays.append((number, rng.randrange(rooms), arrival, arrival + dt.timedelta(rng.randrange(1, 6)), 1, "Deluxe"))
    table = spark.createDataFrame([(r, 1, "Deluxe") for r in range(rooms)], "room_id long, hotel_id long, room_type string")
    return stays, spark.createDataFrame(stays, STAYS), table


def overlaps(stay, others):
    return any(stay[2] < other[3] and other[2] < stay[3] for other in others)


def test_moved_stays_never_overlap(spark):
    stays, rows, rooms = random_stays(spark, 90, 8)
    kept, moved = [], []
    for stay in sorted(stays):
        (moved if overlaps(stay, [k for k in kept if k[1] == stay[1]]) else kept).append(stay)
    found = {r.reservation_id: r.new_room_id for r in reassign_double_bookings(rows, rooms).collect()}
    assert set(found) == {s[0] for s in moved} and {None} < set(found.values())
    final = kept + [(s[0], found[s[0]], *s[2:]) for s in moved if found[s[0]] is not None]
    for stay in final:
        assert not overlaps(stay, [s for s in final if s[1] == stay[1] and s[0] != stay[0]])
    for stay in moved:
        if found[stay[0]] is None:
            assert all(overlaps(stay, [s for s in final if s[1] == room]) for room in range(8))


def test_free_rooms_of_every_night(spark):
    stays, rows, rooms = random_stays(spark, 30, 4)
    periods = sorted((r.from_date, r.to_date, r.free_rooms) for r in free_room_periods(rows, rooms).collect())
    nights = {start + dt.timedelta(k): free for start, end, free in periods for k in range((end - start).days)}
    first, last = min(s[2] for s in stays), max(s[3] for s in stays)
    assert nights == {night: 4 - len({s[1] for s in stays if s[2] <= night < s[3]})
                      for night in (first + dt.timedelta(k) for k in range((last - first).days))}
    assert all(a[1] == b[0] and a[2] != b[2] for a, b in zip(periods, periods[1:]))
    assert free_room_periods(rows.limit(0), rooms).count() == 0


def test_medians_leave_out_the_own_value(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.choice([None, 1.0, 2.0, 2.0, 3.5, 9.0])) for i in range(60)]
    rows += [(100 + n * 10 + i, f"n{n}", float(i)) for n in range(1, 5) for i in range(n)] + [(200, "n1", None)]
    found = medians_without_own(spark.createDataFrame(rows, "id long, g string, rate double"), ["g"], "m").collect()
    for row in found:
        others = sorted(v for i, g, v in rows if g is not None and g == row.g and i != row.id and v is not None)
        middle = len(others) // 2
        assert row.m == ((others[middle] + others[-middle - 1]) / 2 if others else None)


def test_forecast_ignores_the_year_itself(spark):
    rows = [(h, dt.date(y, m, 1), h * 10 + m) for h in (1, 2) for y in (2022, 2023, 2024) for m in range(1, 13)]
    before = spark.createDataFrame(rows, "hotel_id long, month date, arrivals long")
    later = before.unionByName(spark.createDataFrame([(1, dt.date(2025, 5, 1), 999), (3, dt.date(2025, 5, 1), 9)], before.schema))
    found = sorted(tuple(r) for r in forecast_arrivals(later, 2025).collect())
    assert found == sorted(tuple(r) for r in forecast_arrivals(before, 2025).collect()) and len(found) == 24
    assert abs(sum(f for h, _, f in found if h == 2) - sum(20 + m for m in range(1, 13))) < 1e-6


def test_prices_as_published_before_the_day(spark):
    def at(day, hour):
        return dt.datetime(2024, 1, day, hour)

    messages = spark.createDataFrame([(1, 5.0, at(2, 9), 1), (1, 6.0, at(2, 9), 2), (1, 7.0, at(4, 0), 3), (1, None, at(5, 0), 4), (2, 1.0, at(1, 1), 5)],
                                     "menu_id long, published double, kafka_timestamp timestamp, kafka_offset long")
    wanted = spark.createDataFrame([(1, dt.date(2024, 1, d), d) for d in (2, 3, 4, 5, 9)] + [(3, DAY, 0)], "menu_id long, day date, extra int")
    assert {r.extra: r.published_price for r in prices_on(wanted, messages).collect()} == {2: None, 3: 6.0, 4: 6.0, 5: 7.0, 9: 7.0, 0: None}


def test_monthly_revenue_counts_every_order_once(spark):
    orders = spark.createDataFrame([(1, "Paella", DAY), (1, "Paella", DAY), (1, "Sopa", DAY), (1, "Flan", DAY), (2, "Sopa", DAY)],
                                   "restaurant_id long, dish_name string, arrival_date date")
    offers = spark.createDataFrame([(1, "Paella", 5, 10.0), (1, "Paella", 5, 10.0), (1, "Paella", 6, 20.0), (1, "Flan", 7, None)],
                                   "restaurant_id long, dish_name string, menu_id long, price double")
    messages = spark.createDataFrame([(6, 40.0, dt.datetime(2000, 1, 1), 1)],
                                     "menu_id long, published double, kafka_timestamp timestamp, kafka_offset long")
    month = DAY.replace(day=1)
    assert sorted(map(tuple, monthly_revenue(orders, offers, messages).collect())) == [(1, month, 4, 2, 50.0), (2, month, 1, 1, 0.0)]


def test_text_without_header_does_not_spoil_its_neighbours(spark, workdir):
    fields = ("ID Cliente: 7\nFecha Llegada: 2024-01-30\nFecha Salida: 2024-02-02\nTipo Habitacion: Estandar\n"
              "Preferencias Comida: Vegano\nId Habitacion: 101\nID Restaurante: 10\n")
    folder = os.path.join(workdir, "text")
    os.makedirs(folder)
    with open(os.path.join(folder, "r.txt"), "w") as file:
        file.write(f"lost\n*** Reserva 1 ***\n{fields}\n{fields}\n*** Reserva 2 ***\n{fields}Plato: A\nPlato: B\n*** Reserva 3 ***\n{fields}Plato: A\n")
    land_reservations(spark, folder, f"{workdir}/landed", f"{workdir}/rejects")
    assert sorted(r.reservation_id for r in spark.read.parquet(f"{workdir}/landed").collect()) == [1, 3]
    rejects = sorted(r.block.strip() for r in spark.read.parquet(f"{workdir}/rejects").collect())
    assert rejects == [f"*** Reserva 2 ***\n{fields}Plato: A\nPlato: B", fields.strip(), "lost"]
