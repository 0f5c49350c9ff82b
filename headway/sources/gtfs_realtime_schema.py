"""The GTFS Realtime (proto2) message schema, built at run time.

The field names, numbers, labels and types below are those of the public
GTFS Realtime specification (package ``transit_realtime``).  They are
compiled into a protobuf descriptor pool so the standard ``protobuf``
package can decode feed snapshots and render them in the standard JSON
mapping; no generated code is needed.
"""

from __future__ import annotations

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

PACKAGE = "transit_realtime"

# Enumerations: name -> [(value name, number)].
ENUMS = {
    "FeedHeader.Incrementality": [("FULL_DATASET", 0), ("DIFFERENTIAL", 1)],
    "TripUpdate.StopTimeUpdate.ScheduleRelationship": [
        ("SCHEDULED", 0), ("SKIPPED", 1), ("NO_DATA", 2), ("UNSCHEDULED", 3)],
    "VehiclePosition.VehicleStopStatus": [("INCOMING_AT", 0), ("STOPPED_AT", 1), ("IN_TRANSIT_TO", 2)],
    "VehiclePosition.CongestionLevel": [
        ("UNKNOWN_CONGESTION_LEVEL", 0), ("RUNNING_SMOOTHLY", 1), ("STOP_AND_GO", 2),
        ("CONGESTION", 3), ("SEVERE_CONGESTION", 4)],
    "VehiclePosition.OccupancyStatus": [
        ("EMPTY", 0), ("MANY_SEATS_AVAILABLE", 1), ("FEW_SEATS_AVAILABLE", 2),
        ("STANDING_ROOM_ONLY", 3), ("CRUSHED_STANDING_ROOM_ONLY", 4), ("FULL", 5),
        ("NOT_ACCEPTING_PASSENGERS", 6), ("NO_DATA_AVAILABLE", 7), ("NOT_BOARDABLE", 8)],
    "Alert.Cause": [
        ("UNKNOWN_CAUSE", 1), ("OTHER_CAUSE", 2), ("TECHNICAL_PROBLEM", 3), ("STRIKE", 4),
        ("DEMONSTRATION", 5), ("ACCIDENT", 6), ("HOLIDAY", 7), ("WEATHER", 8), ("MAINTENANCE", 9),
        ("CONSTRUCTION", 10), ("POLICE_ACTIVITY", 11), ("MEDICAL_EMERGENCY", 12)],
    "Alert.Effect": [
        ("NO_SERVICE", 1), ("REDUCED_SERVICE", 2), ("SIGNIFICANT_DELAYS", 3), ("DETOUR", 4),
        ("ADDITIONAL_SERVICE", 5), ("MODIFIED_SERVICE", 6), ("OTHER_EFFECT", 7),
        ("UNKNOWN_EFFECT", 8), ("STOP_MOVED", 9), ("NO_EFFECT", 10), ("ACCESSIBILITY_ISSUE", 11)],
    "Alert.SeverityLevel": [("UNKNOWN_SEVERITY", 1), ("INFO", 2), ("WARNING", 3), ("SEVERE", 4)],
    "TripDescriptor.ScheduleRelationship": [
        ("SCHEDULED", 0), ("ADDED", 1), ("UNSCHEDULED", 2), ("CANCELED", 3), ("REPLACEMENT", 5),
        ("DUPLICATED", 6), ("DELETED", 7)],
    "VehicleDescriptor.WheelchairAccessible": [
        ("NO_VALUE", 0), ("UNKNOWN", 1), ("WHEELCHAIR_ACCESSIBLE", 2), ("WHEELCHAIR_INACCESSIBLE", 3)],
    "Stop.WheelchairBoarding": [("UNKNOWN", 0), ("AVAILABLE", 1), ("NOT_AVAILABLE", 2)],
}

# Messages: name -> [(field name, number, label, type)].  A type is a scalar
# name, "enum:<Enum>" or "msg:<Message>"; nested names use dots.
MESSAGES = {
    "FeedMessage": [("header", 1, "req", "msg:FeedHeader"), ("entity", 2, "rep", "msg:FeedEntity")],
    "FeedHeader": [
        ("gtfs_realtime_version", 1, "req", "string"),
        ("incrementality", 2, "opt", "enum:FeedHeader.Incrementality"),
        ("timestamp", 3, "opt", "uint64"), ("feed_version", 4, "opt", "string")],
    "FeedEntity": [
        ("id", 1, "req", "string"), ("is_deleted", 2, "opt", "bool"),
        ("trip_update", 3, "opt", "msg:TripUpdate"), ("vehicle", 4, "opt", "msg:VehiclePosition"),
        ("alert", 5, "opt", "msg:Alert"), ("shape", 6, "opt", "msg:Shape"),
        ("stop", 7, "opt", "msg:Stop"), ("trip_modifications", 8, "opt", "msg:TripModifications")],
    "TripUpdate": [
        ("trip", 1, "req", "msg:TripDescriptor"),
        ("stop_time_update", 2, "rep", "msg:TripUpdate.StopTimeUpdate"),
        ("vehicle", 3, "opt", "msg:VehicleDescriptor"), ("timestamp", 4, "opt", "uint64"),
        ("delay", 5, "opt", "int32"), ("trip_properties", 6, "opt", "msg:TripUpdate.TripProperties")],
    "TripUpdate.StopTimeEvent": [
        ("delay", 1, "opt", "int32"), ("time", 2, "opt", "int64"), ("uncertainty", 3, "opt", "int32")],
    "TripUpdate.StopTimeUpdate": [
        ("stop_sequence", 1, "opt", "uint32"), ("arrival", 2, "opt", "msg:TripUpdate.StopTimeEvent"),
        ("departure", 3, "opt", "msg:TripUpdate.StopTimeEvent"), ("stop_id", 4, "opt", "string"),
        ("schedule_relationship", 5, "opt", "enum:TripUpdate.StopTimeUpdate.ScheduleRelationship"),
        ("stop_time_properties", 6, "opt", "msg:TripUpdate.StopTimeUpdate.StopTimeProperties"),
        ("departure_occupancy_status", 7, "opt", "enum:VehiclePosition.OccupancyStatus")],
    "TripUpdate.StopTimeUpdate.StopTimeProperties": [("assigned_stop_id", 1, "opt", "string")],
    "TripUpdate.TripProperties": [
        ("trip_id", 1, "opt", "string"), ("start_date", 2, "opt", "string"),
        ("start_time", 3, "opt", "string"), ("shape_id", 4, "opt", "string")],
    "VehiclePosition": [
        ("trip", 1, "opt", "msg:TripDescriptor"), ("position", 2, "opt", "msg:Position"),
        ("current_stop_sequence", 3, "opt", "uint32"),
        ("current_status", 4, "opt", "enum:VehiclePosition.VehicleStopStatus"),
        ("timestamp", 5, "opt", "uint64"),
        ("congestion_level", 6, "opt", "enum:VehiclePosition.CongestionLevel"),
        ("stop_id", 7, "opt", "string"), ("vehicle", 8, "opt", "msg:VehicleDescriptor"),
        ("occupancy_status", 9, "opt", "enum:VehiclePosition.OccupancyStatus"),
        ("occupancy_percentage", 10, "opt", "uint32"),
        ("multi_carriage_details", 11, "rep", "msg:VehiclePosition.CarriageDetails")],
    "VehiclePosition.CarriageDetails": [
        ("id", 1, "opt", "string"), ("label", 2, "opt", "string"),
        ("occupancy_status", 3, "opt", "enum:VehiclePosition.OccupancyStatus"),
        ("occupancy_percentage", 4, "opt", "int32"), ("carriage_sequence", 5, "opt", "uint32")],
    "Alert": [
        ("active_period", 1, "rep", "msg:TimeRange"), ("informed_entity", 5, "rep", "msg:EntitySelector"),
        ("cause", 6, "opt", "enum:Alert.Cause"), ("effect", 7, "opt", "enum:Alert.Effect"),
        ("url", 8, "opt", "msg:TranslatedString"), ("header_text", 10, "opt", "msg:TranslatedString"),
        ("description_text", 11, "opt", "msg:TranslatedString"),
        ("tts_header_text", 12, "opt", "msg:TranslatedString"),
        ("tts_description_text", 13, "opt", "msg:TranslatedString"),
        ("severity_level", 14, "opt", "enum:Alert.SeverityLevel"),
        ("image", 15, "opt", "msg:TranslatedImage"),
        ("image_alternative_text", 16, "opt", "msg:TranslatedString"),
        ("cause_detail", 17, "opt", "msg:TranslatedString"),
        ("effect_detail", 18, "opt", "msg:TranslatedString")],
    "TimeRange": [("start", 1, "opt", "uint64"), ("end", 2, "opt", "uint64")],
    "Position": [
        ("latitude", 1, "req", "float"), ("longitude", 2, "req", "float"), ("bearing", 3, "opt", "float"),
        ("odometer", 4, "opt", "double"), ("speed", 5, "opt", "float")],
    "TripDescriptor": [
        ("trip_id", 1, "opt", "string"), ("start_time", 2, "opt", "string"),
        ("start_date", 3, "opt", "string"),
        ("schedule_relationship", 4, "opt", "enum:TripDescriptor.ScheduleRelationship"),
        ("route_id", 5, "opt", "string"), ("direction_id", 6, "opt", "uint32"),
        ("modified_trip", 7, "opt", "msg:TripDescriptor.ModifiedTripSelector")],
    "TripDescriptor.ModifiedTripSelector": [
        ("modifications_id", 1, "opt", "string"), ("affected_trip_id", 2, "opt", "string"),
        ("start_time", 3, "opt", "string"), ("start_date", 4, "opt", "string")],
    "VehicleDescriptor": [
        ("id", 1, "opt", "string"), ("label", 2, "opt", "string"), ("license_plate", 3, "opt", "string"),
        ("wheelchair_accessible", 4, "opt", "enum:VehicleDescriptor.WheelchairAccessible")],
    "EntitySelector": [
        ("agency_id", 1, "opt", "string"), ("route_id", 2, "opt", "string"),
        ("route_type", 3, "opt", "int32"), ("trip", 4, "opt", "msg:TripDescriptor"),
        ("stop_id", 5, "opt", "string"), ("direction_id", 6, "opt", "uint32")],
    "TranslatedString": [("translation", 1, "rep", "msg:TranslatedString.Translation")],
    "TranslatedString.Translation": [("text", 1, "req", "string"), ("language", 2, "opt", "string")],
    "TranslatedImage": [("localized_image", 1, "rep", "msg:TranslatedImage.LocalizedImage")],
    "TranslatedImage.LocalizedImage": [
        ("url", 1, "req", "string"), ("media_type", 2, "req", "string"), ("language", 3, "opt", "string")],
    "Shape": [("shape_id", 1, "opt", "string"), ("encoded_polyline", 2, "opt", "string")],
    "Stop": [
        ("stop_id", 1, "opt", "string"), ("stop_code", 2, "opt", "msg:TranslatedString"),
        ("stop_name", 3, "opt", "msg:TranslatedString"), ("tts_stop_name", 4, "opt", "msg:TranslatedString"),
        ("stop_desc", 5, "opt", "msg:TranslatedString"), ("stop_lat", 6, "opt", "float"),
        ("stop_lon", 7, "opt", "float"), ("zone_id", 8, "opt", "string"),
        ("stop_url", 9, "opt", "msg:TranslatedString"), ("parent_station", 11, "opt", "string"),
        ("stop_timezone", 12, "opt", "string"),
        ("wheelchair_boarding", 13, "opt", "enum:Stop.WheelchairBoarding"),
        ("level_id", 14, "opt", "string"), ("platform_code", 15, "opt", "msg:TranslatedString")],
    "TripModifications": [
        ("selected_trips", 1, "rep", "msg:TripModifications.SelectedTrips"),
        ("start_times", 2, "rep", "string"), ("service_dates", 3, "rep", "string"),
        ("modifications", 4, "rep", "msg:TripModifications.Modification")],
    "TripModifications.Modification": [
        ("start_stop_selector", 1, "opt", "msg:StopSelector"),
        ("end_stop_selector", 2, "opt", "msg:StopSelector"),
        ("propagated_modification_delay", 3, "opt", "int32"),
        ("replacement_stops", 4, "rep", "msg:ReplacementStop"),
        ("service_alert_id", 5, "opt", "string"), ("last_modified_time", 6, "opt", "uint64")],
    "TripModifications.SelectedTrips": [("trip_ids", 1, "rep", "string"), ("shape_id", 2, "opt", "string")],
    "StopSelector": [("stop_sequence", 1, "opt", "uint32"), ("stop_id", 2, "opt", "string")],
    "ReplacementStop": [("travel_time_to_stop", 1, "opt", "int32"), ("stop_id", 2, "opt", "string")],
}

_LABELS = {"opt": descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL,
           "req": descriptor_pb2.FieldDescriptorProto.LABEL_REQUIRED,
           "rep": descriptor_pb2.FieldDescriptorProto.LABEL_REPEATED}
_SCALARS = {name: getattr(descriptor_pb2.FieldDescriptorProto, f"TYPE_{name.upper()}")
            for name in ("string", "bool", "uint32", "int32", "uint64", "int64", "float", "double")}


def _file_descriptor() -> descriptor_pb2.FileDescriptorProto:
    fd = descriptor_pb2.FileDescriptorProto(name="gtfs-realtime.proto", package=PACKAGE, syntax="proto2")
    protos: dict[str, descriptor_pb2.DescriptorProto] = {}
    for name in sorted(MESSAGES, key=lambda n: n.count(".")):
        parent, _, short = name.rpartition(".")
        container = protos[parent].nested_type if parent else fd.message_type
        protos[name] = container.add(name=short)
    for name, values in ENUMS.items():
        parent, _, short = name.rpartition(".")
        container = protos[parent].enum_type if parent else fd.enum_type
        e = container.add(name=short)
        for value_name, number in values:
            e.value.add(name=value_name, number=number)
    for name, fields in MESSAGES.items():
        for field_name, number, label, ftype in fields:
            f = protos[name].field.add(name=field_name, number=number, label=_LABELS[label])
            if ftype.startswith("msg:"):
                f.type = descriptor_pb2.FieldDescriptorProto.TYPE_MESSAGE
                f.type_name = f".{PACKAGE}.{ftype[4:]}"
            elif ftype.startswith("enum:"):
                f.type = descriptor_pb2.FieldDescriptorProto.TYPE_ENUM
                f.type_name = f".{PACKAGE}.{ftype[5:]}"
            else:
                f.type = _SCALARS[ftype]
    for name in ("FeedHeader", "FeedEntity", "TripUpdate", "VehiclePosition", "Alert", "Position",
                 "TripDescriptor", "VehicleDescriptor", "EntitySelector", "TranslatedString", "Stop"):
        protos[name].extension_range.add(start=1000, end=2000)
    return fd


def build_feed_message_class():
    """A new FeedMessage class in its own descriptor pool."""
    pool = descriptor_pool.DescriptorPool()
    pool.Add(_file_descriptor())
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{PACKAGE}.FeedMessage"))


_CLASSES: dict = {}


def feed_message_class():
    """The FeedMessage class, built once per process (for driver-side use)."""
    if "FeedMessage" not in _CLASSES:
        _CLASSES["FeedMessage"] = build_feed_message_class()
    return _CLASSES["FeedMessage"]
