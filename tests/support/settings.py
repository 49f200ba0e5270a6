"""Thresholds set low enough that test data triggers the large-data code paths."""

from factatlas import limits

LARGE_DATA_CONF = {
    limits.HOT_KEY_ROWS.setting: 3,
    limits.SINGLE_TASK_BYTES.setting: 0,
    limits.FULL_SHUFFLE_BYTES.setting: 0,
    limits.LITERAL_TERMS.setting: 20,
    limits.BROADCAST_KEYS.setting: 30,
    limits.DIRECT_PAIRS.setting: 0,
    limits.SHORT_LIST.setting: 4,
    limits.BUCKET_BYTES.setting: 4000,
    limits.BLOCK_DOCUMENTS.setting: 16,
    limits.FULL_SCAN_BYTES.setting: 0,
}
