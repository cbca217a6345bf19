"""Fixed values of the shelf-scan and point-of-sale conventions.

Every function that uses one of these takes it as a parameter with this value as
its default, so a deployment with other conventions passes its own.
"""

from __future__ import annotations

# Reserved scan codes that mark the start of a new shelf in a scanner export:
# the fifteen consecutive codes 77985 through 77999.
SHELF_MARKERS: tuple[int, ...] = (
    77985, 77986, 77987, 77988, 77989, 77990, 77991, 77992,
    77993, 77994, 77995, 77996, 77997, 77998, 77999,
)
MARKER_LOW, MARKER_HIGH = 77985, 77999

# Lines at the top of every scanner export before the first scan line.
PREAMBLE_LINES = 4

# Item key given to scanned products that match no catalog item.
UNMATCHED_SENTINEL = 99999

# Point-of-sale line types that never count as sales.
EXCLUDED_LINE_TYPES: tuple[int, ...] = (4,)

# Heat-map colour ramp: the eleven red-yellow-green anchor colours, from
# lowest (red) to highest (green), as 8-bit RGB.
HEAT_ANCHORS: tuple[tuple[int, int, int], ...] = (
    (165, 0, 38), (215, 48, 39), (244, 109, 67), (253, 174, 97),
    (254, 224, 139), (255, 255, 191), (217, 239, 139), (166, 217, 106),
    (102, 189, 99), (26, 152, 80), (0, 104, 55),
)

# Colour of filler cells that pad short shelves.
FILLER_RGB: tuple[int, int, int] = (160, 173, 173)

# Heat of every facing of a display whose units are all equal.
FLAT_HEAT = 0.5
