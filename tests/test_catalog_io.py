import re

import pytest
from pyspark.sql import functions as F

from skyloom.layout import DEFAULT_LAYOUT
from skyloom.operators import search


def test_layout_properties_text():
    assert DEFAULT_LAYOUT.properties()["overlap"] == "0.01667"
