"""Province names derived from free-text listing addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Provinces that get a document in the province x category report, in report order.
LISTED_PROVINCES = (
    "黑龙江省", "福建省", "山西省", "江西省", "浙江省", "江苏省",
    "安徽省", "内蒙古自治区", "辽宁省", "河北省", "吉林省",
)

#: An address placeholder meaning "no address"; the price-total jobs skip it.
EMPTY_ADDRESS = "空"


def province_of(address: Column) -> Column:
    """The province an address reports under.

    Addresses mentioning 内蒙古 keep the text up to the first 区 (so the
    autonomous region's full name); every other address keeps the text up to
    the first 省 and gets 省 appended, even when it had none (北京市 becomes
    北京市省).  The rule is applied as written, with no trimming.
    """
    return (
        F.when(address.contains("内蒙古"), F.concat(F.substring_index(address, "区", 1), F.lit("区")))
        .otherwise(F.concat(F.substring_index(address, "省", 1), F.lit("省")))
    )
