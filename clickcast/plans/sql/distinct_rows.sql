-- Segment weights with whole-row repeats removed.
SELECT DISTINCT segment_kind, segment_value, property_id, weight FROM segment_weights
