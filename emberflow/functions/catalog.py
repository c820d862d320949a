"""Code tables and label expressions: genre names, time-of-day bands, bike codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genre names by flag position 0..18 of the movie catalogue.
GENRES = ["unknown", "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary",
          "Drama", "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller",
          "War", "Western"]

# Bike calendar and weather code labels.
SEASONS = {1: "spring", 2: "summer", 3: "fall", 4: "winter"}
WEATHER = {1: "clear", 2: "mist", 3: "light_rain", 4: "heavy_rain"}
WEEKDAYS = {0: "Sunday", 1: "Monday", 2: "Tuesday", 3: "Wednesday", 4: "Thursday", 5: "Friday", 6: "Saturday"}

# Scale factors that bring the normalised bike weather measures back to physical units.
TEMP_MAX_C = 41.0
FEELS_MAX_C = 50.0
HUMIDITY_PCT = 100.0
WIND_MAX_KMH = 67.0


def genre_names(flags: Column, first: int = 0) -> Column:
    """Names of the flag positions set to 1, in position order (empty when none)."""
    # One expression per known position (no lambda), unset positions as "" then removed.
    picked = [F.when(F.try_element_at(flags, F.lit(pos + 1)) == 1, F.lit(name)).otherwise(F.lit(""))
              for pos, name in enumerate(GENRES) if pos >= first]
    return F.array_remove(F.array(*picked), "")


def genre_mask(flags: Column, first: int = 1) -> Column:
    """The set genres as an integer: bit ``i - first`` is set when flag position
    ``i >= first`` is 1 (0 when none is, or the flags are null)."""
    mask = F.lit(0)
    for pos in range(first, len(GENRES)):
        mask = mask.bitwiseOR(F.when(F.try_element_at(flags, F.lit(pos + 1)) == 1, F.lit(1 << (pos - first)))
                              .otherwise(F.lit(0)))
    return mask


def mask_members(mask: Column, width: int) -> Column:
    """Positions 0..width-1 of the bits set in ``mask``, ascending."""
    picked = [F.when(mask.bitwiseAND(F.lit(1 << b)) != 0, F.lit(b)).otherwise(F.lit(-1)) for b in range(width)]
    return F.array_remove(F.array(*picked), -1)


def time_of_day_band(hour: Column) -> Column:
    """7-11 morning, 12-13 lunch, 14-17 afternoon, 18-22 evening, 23 and 0-6 night."""
    return (F.when(hour.between(7, 11), "morning").when(hour.between(12, 13), "lunch")
            .when(hour.between(14, 17), "afternoon").when(hour.between(18, 22), "evening")
            .when(hour.isNotNull(), "night"))


def decode(code: Column, table: dict) -> Column:
    """Label of a code from a small literal map; unknown codes give null."""
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), code)
