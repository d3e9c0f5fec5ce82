"""Default run timestamps for queries, based on an export taken on 4 November 2024."""

from datetime import datetime

EXPORTED_AT = datetime(2024, 11, 4, 18, 20)
EXPORTED_AT_EPOCH = 1_730_762_400
REFRESHED_AT = datetime(2024, 11, 4, 18, 0)
EXPIRED_AT = datetime(2024, 11, 4, 19, 0)
POLLS_LOADED_AT = datetime(2024, 11, 5, 12, 0)
ALL_LOADED_AT = datetime(2024, 11, 8, 12, 0)
HELD_OUT_FROM = datetime(2024, 10, 29)
