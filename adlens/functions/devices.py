"""Device class of an operating-system name.

The class is looked up by exact spelling: case and spaces matter, and a name
missing from the table has no class (null), which is different from 'Other'.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 known OS spellings and the device class each belongs to.
DEVICE_CLASSES: dict[str, str] = {
    "Windows": "Desktop",
    "WINDOWS": "Desktop",
    "MAC": "Desktop",
    "Mac": "Desktop",
    "Ubuntu": "Desktop",
    "Linux": "Desktop",
    "Chrome OS": "Desktop",
    "Android Mobile": "Android Mobile",
    "android mobile": "Android Mobile",
    "Android Generic": "Android Mobile",
    "android tablet": "Android Mobile",
    "Android Table": "Android Mobile",
    "Android Tablet": "Android Mobile",
    "iphone": "Apple Mobile",
    "ipad": "Apple Mobile",
    "windows phone os": "Other",
    "NOTSUPPORTED": "Other",
    "Smart TV": "Other",
    "OTT": "Other",
}


def device_class(os_name: Column, classes: dict[str, str] | None = None) -> Column:
    """Device class of an OS name, or null for an unknown spelling."""
    table = DEVICE_CLASSES if classes is None else classes
    literal_map = F.create_map(*[F.lit(v) for v in chain.from_iterable(table.items())])
    return F.when(os_name.isNotNull(), F.try_element_at(literal_map, os_name))
