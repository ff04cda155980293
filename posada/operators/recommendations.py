"""Dishes to offer a guest at the next stay.

A guest's next dish is estimated from the guest's own bookings and, as far as these
are few, from those of all guests with the same meal preference. How much the own
bookings count is measured: by how much more often guests repeat a dish than
chance would have it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posada.functions.text import composed_lower_key

MEAT_AND_FISH = ("cerdo", "ternera", "pollo", "bacalao", "atún", "mejillón", "gamba", "pescado", "crustáceos", "moluscos")
DAIRY = ("leche", "mantequilla", "queso", "yogur", "nata", "lácteos")
# Ingredients and allergens that a dish for guests of each meal preference must not have.
AVOIDED_FOODS = {
    "Ninguna": (),
    "Vegetariano": MEAT_AND_FISH,
    "Vegano": (*MEAT_AND_FISH, *DAIRY, "huevo"),
    "Sin gluten": ("harina", "gluten"),
    "Sin lácteos": DAIRY,
}
# Guests whose repeats exceed chance by less than this have no habits to speak of.
LEAST_EXCESS = 0.001


def suitable_dishes(matches: DataFrame) -> DataFrame:
    """restaurant_id, preference and dish_name of the dishes on available menus that
    guests of the preference can eat. A name is left out if any of the restaurant's
    dishes of that name has an avoided food."""
    listed = F.concat_ws(",", "ingredients", "allergens")
    foods = F.transform(F.split(listed, ","), lambda food: composed_lower_key(F.trim(food)))

    def avoided(names: tuple[str, ...]) -> Column:
        return F.bool_or(F.arrays_overlap("foods", F.array(*map(F.lit, names)).cast("array<string>")))

    return (matches.filter("available AND restaurant_id IS NOT NULL AND name IS NOT NULL")
            .select("restaurant_id", F.col("name").alias("dish_name"), foods.alias("foods"))
            .groupBy("restaurant_id", "dish_name")
            .agg(F.array(*(F.struct(F.lit(p).alias("preference"), avoided(names).alias("avoided"))
                           for p, names in AVOIDED_FOODS.items())).alias("verdicts"))
            .select("restaurant_id", "dish_name", F.inline("verdicts")).filter("NOT avoided").drop("avoided"))


def count_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings of each dish by each guest, and the last of them. Those without a dish
    are a row with no orders."""
    return (bookings.filter("customer_id IS NOT NULL AND restaurant_id IS NOT NULL")
            .groupBy("customer_id", "dish_name")
            .agg(F.count("dish_name").alias("orders"),
                 F.max(F.struct("arrival_date", "reservation_id", "restaurant_id", "meal_preference")).alias("last")))


def describe_guests(counts: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per guest: the restaurant booked last, the preference in the profile or
    else in the last booking (others than the known ones count as none), the number of
    booked dishes and the chance that two of them are for the same dish."""
    guests = counts.groupBy("customer_id").agg(
        F.sum("orders").alias("total"), F.max("last").alias("last"),
        (F.sum(F.col("orders") * (F.col("orders") - 1)) / F.expr("nullif(sum(orders) * (sum(orders) - 1), 0)")).alias("repeats"))
    told = F.coalesce("dietary_preference", "last.meal_preference")
    return guests.join(profiles.select("customer_id", "dietary_preference"), "customer_id", "left").select(
        "customer_id", "last.restaurant_id", "total", "repeats",
        F.when(told.isin(*AVOIDED_FOODS), told).otherwise("Ninguna").alias("preference"))


def dish_popularity_by_preference(counts: DataFrame, guests: DataFrame) -> DataFrame:
    """Mean share of each dish in the bookings of guests with a preference. Every guest
    weighs the same, an agency with a tenth of all bookings too."""
    ordered = guests.filter("total > 0")
    members = ordered.groupBy("preference").agg(F.count(F.lit(1)).alias("members"))
    return (counts.filter("orders > 0").join(ordered, "customer_id").groupBy("preference", "dish_name")
            .agg(F.sum(F.col("orders") / F.col("total")).alias("shares")).join(members, "preference")
            .select("preference", "dish_name", (F.col("shares") / F.col("members")).alias("popularity")))


def weight_of_others(guests: DataFrame, popularity: DataFrame) -> float:
    """Number of own bookings that weigh as much as the popularity of dishes, 1 at least."""
    chance = popularity.groupBy("preference").agg(F.sum(F.col("popularity") ** 2).alias("chance"))
    excess, varied = guests.filter("repeats IS NOT NULL").join(chance, "preference").agg(
        F.avg(F.col("repeats") - F.col("chance")), F.avg(1 - F.col("repeats"))).first()
    return max((varied or 0.0) / max(excess or 0.0, LEAST_EXCESS), 1.0)


def recommend_dishes(counts: DataFrame, guests: DataFrame, popularity: DataFrame, suitable: DataFrame,
                     weight: float, dishes: int = 5) -> DataFrame:
    """The ``dishes`` likeliest next dishes of each guest among those suitable at the
    guest's restaurant: customer_id, restaurant_id, place (from 1), dish_name,
    own_orders and score, the estimated chance. Ties go by name. Guests whose
    restaurant has nothing suitable get no row.

    A dish that a guest never booked ranks by popularity alone, so the most popular
    ones of each restaurant and preference and the guest's own dishes are all that can
    win: guests are never paired with every dish."""
    served = suitable.join(popularity, ["preference", "dish_name"], "left").fillna(0.0, ["popularity"])
    order = Window.partitionBy("restaurant_id", "preference").orderBy(F.desc("popularity"), "dish_name")
    popular = served.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= dishes).drop("n")
    own = counts.select("customer_id", "dish_name", "orders").join(guests, "customer_id").join(
        served, ["restaurant_id", "preference", "dish_name"])
    others = guests.join(popular, ["restaurant_id", "preference"]).withColumn("orders", F.lit(0).cast("long"))
    columns = ["customer_id", "restaurant_id", "dish_name", "total", "popularity"]
    scored = (own.select(*columns, "orders").unionByName(others.select(*columns, "orders"))
              .groupBy(*columns).agg(F.max("orders").alias("own_orders"))
              .withColumn("score", (F.col("own_orders") + weight * F.col("popularity")) / (F.col("total") + weight)))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "dish_name")
    return scored.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= dishes).select(
        "customer_id", "restaurant_id", "place", "dish_name", "own_orders", "score")
