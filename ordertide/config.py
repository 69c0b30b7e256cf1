"""Constants of the order analytics jobs.

The values below are fixed by the message formats and the ID layout that the
producers and the key-value store already use, so results stay comparable with
what is served today.
"""

# Business time zone: Asia/Shanghai, a fixed UTC+8 offset with no daylight saving.
BUSINESS_ZONE = "Asia/Shanghai"
ZONE_OFFSET_MS = 8 * 3600 * 1000
DAY_MS = 86_400_000
HOUR_MS = 3_600_000

# Sales job: refresh interval of the served daily totals.
SALES_TICK_MS = 4_000

# Hot-item job: one-hour window sliding every 5 seconds, built from 5 s panes.
PANE_MS = 5_000
WINDOW_MS = 3_600_000
PANES_PER_WINDOW = WINDOW_MS // PANE_MS  # 720

# Event-time variant: 5 s windows and a 30 s out-of-order tolerance.
EVENT_WINDOW_MS = 5_000
WATERMARK_DELAY_MS = 30_000

# Snowflake ID layout: 41 time bits since the custom epoch, 5 data-center bits,
# 5 machine bits and a 12-bit sequence.
ID_EPOCH_MS = 1_480_166_465_631  # 2016-11-26 13:21:05.631 UTC
ID_TIME_BITS = 41
ID_SEQUENCE_BITS = 12
ID_MACHINE_BITS = 5
ID_DC_BITS = 5
ID_MACHINE_SHIFT = ID_SEQUENCE_BITS
ID_DC_SHIFT = ID_SEQUENCE_BITS + ID_MACHINE_BITS
ID_TIME_SHIFT = ID_SEQUENCE_BITS + ID_MACHINE_BITS + ID_DC_BITS
ID_SEQUENCE_SIZE = 1 << ID_SEQUENCE_BITS  # 4096 IDs per millisecond per worker
ID_WORKER_MAX = 31

# Store keys written by the sales job; the trailing spaces are part of the keys.
GMV_KEY = "GMV = "
USER_COUNT_KEY = "userCount = "
# Prefix of the per-item keys written by the hot-item job.
ITEM_KEY_PREFIX = "sku_id="

# Topics of the message feeds; the keyed one carries sales under their order number.
SALES_TOPIC = "order_created"
KEYED_SALES_TOPIC = "order_keyed"
ITEM_TOPIC = "order_detail"
