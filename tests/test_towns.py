import math

import pytest

from lauter.operators.towns import find_location_outliers, suggest_aliases
from tests.support import TUE, create_df, listing, rows


def test_suggests_country_for_unknown_spelling_from_matching_cities(spark):
    locations = [
        *[("Port", "Xland")] * 2,
        ("Port", "Yland"),
        ("Hill", "Yland"),
        *[(" PORT", "Xlnd")] * 2,
        ("Hill", "xlnd "),
        (None, "Xlnd"),
        ("Faraway", "Newland"),
        ("Port", " "),
    ]
    records = [
        listing(n, city=city, country=country)
        for n, (city, country) in enumerate(locations)
    ]
    aliases_df = create_df(
        spark, [("xland", "Xland"), ("yland", "Yland")], "country_aliases"
    )
    assert rows(suggest_aliases(create_df(spark, records, "listings"), aliases_df)) == [
        ("newland", 1, None, None),
        ("xlnd", 4, "Xland", 0.5),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_detects_location_outliers_within_each_city(spark):
    coordinates_by_id = {
        "a": (10.0, 179.9),
        "b": (10.1, 179.9),
        "c": (10.2, 179.9),
        "across the meridian": (10.0, -179.9),
        "far": (12.0, 179.9),
        "swapped": (179.9, 10.0),
        "zero": (0.0, 0.0),
        "half": (None, 5.0),
        "not a number": (math.nan, 5.0),
    }
    records = [
        listing(
            n, TUE, id=brewery_id, city="Port", latitude=latitude, longitude=longitude
        )
        for n, (brewery_id, (latitude, longitude)) in enumerate(
            coordinates_by_id.items()
        )
    ]
    superseded = listing(20, id="a", city="Port", latitude=50.0, longitude=5.0)
    only_in_city = listing(21, id="alone", city="Hill", latitude=0.0, longitude=0.0)
    outliers_df = find_location_outliers(
        create_df(spark, [*records, superseded, only_in_city], "listings")
    )
    assert rows(outliers_df, "id", "distance_m", "is_swapped") == [
        ("far", 222_390, False),
        ("swapped", None, True),
        ("zero", None, False),
    ]
