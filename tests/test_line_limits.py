"""Lines with very long fields, huge prices and line ends inside fields."""
from landbook.plans.models import _forecast_district


def test_old_months_count_in_forecasts():
    import pandas as pd

    months = pd.DataFrame({"district": "X", "m": range(120), "median_price": 100_000.0, "n": 5})
    months["median_price"] += months["m"] * 100
    changed = months.assign(median_price=months["median_price"].where(months["m"] >= 40, 50_000.0))
    assert not _forecast_district(months).equals(_forecast_district(changed))
