"""The best arrangement of a display: its items on the shelves where they sell best across the chain."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfheat.operators.layout import DISPLAY

ITEM_KEY = ["item_pk", "item_cpk"]


def shelf_strengths(facings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How well each item sells on each shelf number, and anywhere: two tables with ``strength``.

    ``facings`` has every identified facing with its item's units. On one display an item is as strong as its share
    of the display's units for each of its facings. Displays without units say nothing; 0 where all are so.
    """
    per_display = facings.groupBy(*DISPLAY, *ITEM_KEY).agg(
        F.count(F.lit(1)).alias("facings"), F.max("units").cast("double").alias("units"), F.collect_set("shelf").alias("shelves"))
    total = F.sum("units").over(Window.partitionBy(*DISPLAY))
    shares = per_display.withColumn("share", F.when(total > 0, F.col("units") / total / F.col("facings")))
    mean = F.coalesce(F.avg("share"), F.lit(0.0)).alias("strength")
    return (shares.select(*ITEM_KEY, "share", F.explode("shelves").alias("shelf")).groupBy(*ITEM_KEY, "shelf").agg(mean),
            shares.groupBy(*ITEM_KEY).agg(mean))


def best_shelves(value: np.ndarray, shelf: np.ndarray) -> np.ndarray:
    """The shelf of each facing that makes the sum of ``value[facing, shelf]`` largest.

    ``shelf`` holds today's shelves (from 0), each of which keeps its number of facings. Facings change places in
    rings of shelves, each ring the facings that gain most, until no ring gains anything: then none better exists.
    """
    shelf, n = shelf.copy(), value.shape[1]
    least_gain = 1e-12 * max(np.abs(value).max(initial=0), 1e-300)
    while True:
        own = value[np.arange(len(shelf)), shelf]
        gain, mover = np.full((n, n), -np.inf), np.zeros((n, n), int)
        for at in range(n):
            here = np.flatnonzero(shelf == at)
            if len(here):
                gains = value[here] - own[here, None]
                gain[at], mover[at] = gains.max(0), here[gains.argmax(0)]
                gain[at, at] = -np.inf
        reached, came_from, changed = np.zeros(n), np.full(n, -1), -1
        for _ in range(n + 1):
            further = reached[:, None] + gain
            better = further.max(0) > reached + least_gain
            if not better.any():
                return shelf
            came_from[better], changed = further.argmax(0)[better], int(np.flatnonzero(better)[0])
            reached = np.where(better, further.max(0), reached)
        for _ in range(n):  # back along the way, which by now must run in a ring
            changed = came_from[changed]
        at = changed
        moves = []
        while not moves or at != changed:
            moves.append((mover[came_from[at], at], at))
            at = came_from[at]
        for facing, to in moves:
            shelf[facing] = to


def _rearranged(display: pd.DataFrame) -> pd.DataFrame:
    """One display's places with the item to put there; items stay where they are when they may."""
    display = display.sort_values(["shelf", "slot"], ignore_index=True)
    numbers, today = np.unique(display["shelf"], return_inverse=True)
    value = np.array([[strength for _, strength in sorted((s["shelf"], s["strength"]) for s in row)] for row in display["strengths"]])
    chosen = best_shelves(value, today)
    item = pd.factorize(pd.MultiIndex.from_frame(display[ITEM_KEY]))[0]
    placed = np.full(len(display), -1)
    for shelf in range(len(numbers)):
        coming = list(np.flatnonzero(chosen == shelf))
        places = np.flatnonzero(today == shelf)
        for place in places:
            same = next((facing for facing in coming if item[facing] == item[place]), None)
            if same is not None:
                placed[place] = same
                coming.remove(same)
        placed[places[placed[places] < 0]] = coming
    new = display[ITEM_KEY].iloc[placed].reset_index(drop=True)
    return display[[*DISPLAY, "shelf", "slot", *ITEM_KEY]].assign(
        new_pk=new["item_pk"], new_cpk=new["item_cpk"], strength=value[placed, today])


def arrange_displays(facings: DataFrame) -> DataFrame:
    """Every place of an identified facing with today's item and the item that the best arrangement puts there.

    Each item keeps its number of facings. A display holds at most one export file's facings, so one task arranges it.
    """
    on_shelf, anywhere = shelf_strengths(facings)
    shelves = facings.select(*DISPLAY, "shelf").distinct()
    choices = facings.select(*DISPLAY, *ITEM_KEY).distinct().join(shelves, DISPLAY)
    rated = choices.join(on_shelf, [*ITEM_KEY, "shelf"], "left").join(anywhere.withColumnRenamed("strength", "_any"), ITEM_KEY)
    strengths = rated.groupBy(*DISPLAY, *ITEM_KEY).agg(
        F.collect_list(F.struct("shelf", F.coalesce("strength", "_any").alias("strength"))).alias("strengths"))
    places = facings.select(*DISPLAY, "shelf", "slot", *ITEM_KEY).join(strengths, [*DISPLAY, *ITEM_KEY])
    return places.groupBy(*DISPLAY).applyInPandas(
        _rearranged, "store_id long, display_id string, shelf int, slot int, item_pk long, item_cpk long, "
        "new_pk long, new_cpk long, strength double")
