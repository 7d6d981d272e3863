"""Split trips into training and test sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofmonth

from cablake.plans.staging import filter_plausible
from cablake.schemas import PICKUP_COL
from cablake.sources.scratch import materialize

TEST_DAYS = (5, 10, 15, 20, 25, 30)


def split_by_day(
    staged: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Select ``columns`` from the plausible trips and split them into training and test sets.

    Whole days of the month are held out, so duplicate trips cannot leak across the split.
    """
    trips = materialize(filter_plausible(staged).select(*columns))
    is_test = dayofmonth(PICKUP_COL).isin(*TEST_DAYS)
    return trips.filter(~is_test), trips.filter(is_test)
