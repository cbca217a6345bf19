"""Heat to red-yellow-green colour, in integer arithmetic.

The ramp has 256 steps spread linearly over the eleven anchor colours in
``constants.HEAT_ANCHORS``. With i = min(255, floor(heat * 256)),
k = min(9, floor(10 i / 255)) and w = 10 i - 255 k, each channel is
floor((A[k] (255 - w) + A[k + 1] w) / 255). Integer steps keep every engine's
answer identical.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfheat.constants import FILLER_RGB, HEAT_ANCHORS


def _channel_array(channel: int, anchors) -> Column:
    return F.array(*[F.lit(a[channel]) for a in anchors])


def heat_rgb(heat: Column, is_filler: Column,
             anchors=HEAT_ANCHORS, filler=FILLER_RGB) -> tuple[Column, Column, Column]:
    """(red, green, blue) INT columns for a heat in [0, 1]; fillers get the filler colour."""
    last = len(anchors) - 1
    i = F.least(F.lit(255), F.floor(heat * 256)).cast("int")
    k = F.least(F.lit(last - 1), F.floor(i * last / 255)).cast("int")
    w = i * last - k * 255
    out = []
    for ch in range(3):
        arr = _channel_array(ch, anchors)
        lo = F.element_at(arr, k + 1)
        hi = F.element_at(arr, k + 2)
        value = F.floor((lo * (255 - w) + hi * w) / 255).cast("int")
        out.append(F.when(is_filler, F.lit(filler[ch])).otherwise(value))
    return out[0], out[1], out[2]
