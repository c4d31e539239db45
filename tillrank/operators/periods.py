"""Time-based split of purchases into the training and validation periods used downstream."""

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.columns import CUSTOMER_COL, DATE_COL, PAIR_KEY

WINDOW_DAYS = 168
VALIDATION_DAYS = 8
# Above this many input files, file pruning is worth the cost of an extra Spark job.
SMALL_FILE_COUNT = 16


def filter_complete_purchases(purchases: DataFrame) -> DataFrame:
    """Drop purchases with a null date, customer or article.

    Duplicate rows are kept because each one represents a separate unit.
    """
    missing_cols = [
        name for name in (DATE_COL, *PAIR_KEY) if name not in purchases.columns
    ]
    if missing_cols:
        raise ValueError(f"The purchases lack the columns {', '.join(missing_cols)}.")
    return purchases.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (DATE_COL, *PAIR_KEY))
    )


def aggregate_purchase_history(purchases: DataFrame) -> DataFrame:
    """Return the ``units`` bought and the latest purchase's ``days_ago`` per customer and article."""
    return purchases.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("units"), F.min("days_ago").alias("days_ago")
    )


class PurchaseWindow:
    """A trailing window of complete purchases, with the last days held out for validation.

    The window starts ``window_days`` before the latest purchase and ends on it. Boundary dates are
    computed once and used as literals in every filter, so predicate pushdown can skip the files
    and row groups outside the window.
    """

    def __init__(
        self,
        purchases: DataFrame,
        window_days: int = WINDOW_DAYS,
        validation_days: int = VALIDATION_DAYS,
    ):
        if not 0 <= validation_days <= window_days:
            raise ValueError("The validation days must fit into the window.")
        self._all_rows = purchases
        self.purchases = filter_complete_purchases(purchases)
        self.window_days = window_days
        self.validation_days = validation_days

    @cached_property
    def _last_dates(self) -> list[date]:
        """The latest dates with a complete purchase, going back far enough to reach the training period.

        The null checks read the wide id columns. For large tables, a date-only scan first narrows
        the search to a recent date range, falling back to a full scan if that range has too few dates.
        """
        n_dates = self.validation_days + 1
        if len(self._all_rows.inputFiles()) > SMALL_FILE_COUNT:
            min_date = _date_literal(
                min(_get_latest_dates(self._all_rows, 2 * n_dates), default=None)
            )
            latest_dates = _get_latest_dates(
                self.purchases.filter(F.col(DATE_COL) >= min_date), n_dates
            )
            if len(latest_dates) == n_dates:
                return latest_dates
        return _get_latest_dates(self.purchases, n_dates)

    def before_latest(self, days: int) -> date | None:
        """Return the date ``days`` days before the latest purchase, or None if there are no purchases."""
        return self._last_dates[0] - timedelta(days) if self._last_dates else None

    @property
    def start(self) -> date | None:
        return self.before_latest(self.window_days)

    @property
    def latest_training(self) -> date | None:
        """The date of the latest training purchase, used as the reference date for ``days_ago``."""
        training_end = self.before_latest(self.validation_days)
        return next(
            (day for day in self._last_dates if self.start <= day <= training_end), None
        )

    @property
    def week(self) -> Column:
        """The zero-based week index of a purchase, counted from the start of the window."""
        return F.floor(F.datediff(DATE_COL, _date_literal(self.start)) / 7).cast("int")

    @property
    def is_validation(self) -> Column:
        return F.col(DATE_COL) > _date_literal(self.before_latest(self.validation_days))

    @property
    def is_training(self) -> Column:
        return (F.col(DATE_COL) >= _date_literal(self.start)) & ~self.is_validation

    def is_recent(self, days: int) -> Column:
        return self.is_training & (
            F.col(DATE_COL) >= F.date_sub(_date_literal(self.latest_training), days)
        )

    def since(self, days: int) -> DataFrame:
        """Return all purchases made at most ``days`` days before the latest purchase."""
        return self.purchases.filter(
            F.col(DATE_COL) >= _date_literal(self.before_latest(days))
        )

    @property
    def window(self) -> DataFrame:
        return self.since(self.window_days)

    @property
    def validation(self) -> DataFrame:
        return self.purchases.filter(self.is_validation)

    @property
    def training(self) -> DataFrame:
        days_ago = F.datediff(_date_literal(self.latest_training), DATE_COL)
        return self.purchases.filter(self.is_training).withColumn("days_ago", days_ago)

    def recent(self, days: int) -> DataFrame:
        """Return the training purchases with ``days_ago`` between 0 and ``days``, inclusive."""
        return self.training.filter(self.is_recent(days))

    @property
    def truth(self) -> DataFrame:
        """The ground truth: distinct (customer, article) pairs purchased in the validation period."""
        return self.validation.select(*PAIR_KEY).distinct()

    @property
    def validation_customers(self) -> DataFrame:
        return self.validation.select(CUSTOMER_COL).distinct()

    def require_training(self) -> None:
        """Raise ``ValueError`` if the training period has no purchases."""
        if self.latest_training is None:
            raise ValueError("There are no purchases in the training period.")

    def dates(self) -> dict[str, date | None]:
        """Return the inclusive start and end dates of the training and validation periods."""
        return {
            "training_start": self.start,
            "training_end": self.before_latest(self.validation_days),
            "validation_start": self.before_latest(self.validation_days - 1),
            "validation_end": self.before_latest(0),
        }


def _get_latest_dates(purchases: DataFrame, n: int) -> list[date]:
    dates_desc = (
        purchases.select(DATE_COL).distinct().dropna().orderBy(F.desc(DATE_COL))
    )
    return [day for (day,) in dates_desc.limit(n).collect()]


def _date_literal(value: date | None) -> Column:
    return F.lit(value and value.isoformat()).cast("date")
