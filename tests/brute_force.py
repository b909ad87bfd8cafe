"""Brute-force Python reference implementations of the transaction log results that SQL cannot express."""

import json
from itertools import combinations

FIELD_TYPES = {"account_id": int, "due_cents": int, "stage": str, "memo": str}


def _get_commit_lsns(records: list[dict]) -> dict[int, int]:
    rolled_back = {record["txid"] for record in records if record["record_type"] == "R"}
    newest_first = sorted(records, key=lambda record: -record["lsn"])
    return {
        r["txid"]: r["lsn"]
        for r in newest_first
        if r["record_type"] == "C" and r["txid"] not in rolled_back
    }


def _get_committed_records(records: list[dict]) -> list[dict]:
    commit_lsns = _get_commit_lsns(records)
    records_by_lsn = {
        record["lsn"]: record for record in records if record["txid"] in commit_lsns
    }
    return [
        records_by_lsn[lsn]
        for lsn in sorted(records_by_lsn)
        if records_by_lsn[lsn]["table_name"] is not None
    ]


def _parse_row_image(text: str | None) -> dict:
    try:
        image = json.loads(text or "")
    except ValueError:
        return {}
    return image if isinstance(image, dict) else {}


def _value_if_type_matches(value: object, expected_type: type) -> object:
    is_valid = type(value) is expected_type and (
        expected_type is not int or -(2**63) <= value < 2**63
    )
    return value if is_valid else None


def replayed_rows(records: list[dict]) -> list[dict]:
    """Replay the committed records in LSN order and return the resulting rows."""
    rows: dict[tuple, dict] = {}
    for record in _get_committed_records(records):
        record_type, table, row_id = (
            record["record_type"],
            record["table_name"],
            (record["table_name"], record["row_key"]),
        )
        image = _parse_row_image(record["new_data"]) | {"last_lsn": record["lsn"]}
        if record_type == "T":
            rows = {
                other_id: row for other_id, row in rows.items() if other_id[0] != table
            }
        elif record["row_key"] is None:
            continue
        elif record_type == "D":
            rows.pop(row_id, None)
        elif record_type == "I":
            rows[row_id] = image
        elif record_type == "U" and record["new_key"] is not None:
            rows.pop(row_id, None)
            rows[table, record["new_key"]] = image
        elif record_type == "U" and row_id in rows:
            rows[row_id] |= image
    return [
        {"table_name": table, "row_key": key, "last_lsn": row["last_lsn"]}
        | {
            name: _value_if_type_matches(row.get(name), expected_type)
            for name, expected_type in FIELD_TYPES.items()
        }
        for (table, key), row in rows.items()
    ]


def key_chains(records: list[dict]) -> list[dict]:
    """Follow each primary key change through the log to the row's final key or deletion."""

    def is_key_change(record: dict) -> bool:
        return record["record_type"] == "U" and None not in (
            record["row_key"],
            record["new_key"],
        )

    log, chains = _get_committed_records(records), []
    for start, change in enumerate(log):
        if not is_key_change(change):
            continue
        chain = change | {
            "final_key": change["new_key"],
            "n_moves": 1,
            "is_deleted": False,
        }
        for later_change in log[start + 1 :]:
            if (later_change["table_name"], later_change["row_key"]) != (
                change["table_name"],
                chain["final_key"],
            ):
                continue
            if later_change["record_type"] == "D":
                chain["is_deleted"] = True
                break
            if is_key_change(later_change):
                chain.update(
                    final_key=later_change["new_key"], n_moves=chain["n_moves"] + 1
                )
        chains.append(chain)
    return chains


def _find_conflicts(records: list[dict]) -> list[tuple[int, int]]:
    """Return every pair of conflicting transactions as (earlier, later) in commit order."""
    commit_lsns = _get_commit_lsns(records)
    written_rows, truncated_tables, written_tables = (
        {txid: set() for txid in commit_lsns} for _ in range(3)
    )
    for record in _get_committed_records(records):
        txid, table = record["txid"], record["table_name"]
        if record["record_type"] == "T":
            truncated_tables[txid].add(table)
            written_tables[txid].add(table)
        elif record["record_type"] in ("I", "U", "D"):
            for key in {record["row_key"], record["new_key"]} - {None}:
                written_rows[txid].add((table, key))
                written_tables[txid].add(table)
    return [
        (a, b)
        for a, b in combinations(sorted(commit_lsns, key=commit_lsns.get), 2)
        if written_rows[a] & written_rows[b]
        or truncated_tables[a] & written_tables[b]
        or truncated_tables[b] & written_tables[a]
    ]


def conflict_groups(records: list[dict]) -> list[dict]:
    """Group transactions into the connected components of the conflict graph."""
    groups = {txid: {txid} for txid in _get_commit_lsns(records)}
    for a, b in _find_conflicts(records):
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        {"txid": txid, "group_id": min(group), "group_size": len(group)}
        for txid, group in groups.items()
    ]


def conflict_waves(records: list[dict]) -> list[dict]:
    """Assign each transaction to the first wave after all earlier transactions that it conflicts with."""
    commit_lsns = _get_commit_lsns(records)
    waves = dict.fromkeys(commit_lsns, 1)
    for earlier, later in _find_conflicts(records):
        waves[later] = max(waves[later], waves[earlier] + 1)
    return [
        {"txid": txid, "commit_lsn": commit_lsns[txid], "wave": wave}
        for txid, wave in waves.items()
    ]
