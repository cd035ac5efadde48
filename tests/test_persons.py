"""Compare the person jobs with brute-force reference implementations. All person records are synthetic."""

import random
import re
from datetime import date
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest

from rowferry.jobs.persons import (
    duplicate_patient_clusters,
    family_load_order,
    similar_patient_pairs,
)
from rowferry.operators import graphs, similarity
from rowferry.session import stage_as_table
from tests.support import to_multiset, write_hospital_tables


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def normalize_names(person: dict) -> tuple[str, str] | None:
    parts = [
        (person.get(field) or "").strip(" ")
        for field in ("person_firstname", "person_lastname")
    ]
    return (
        tuple(re.sub("[A-Z]", lambda match: match[0].lower(), part) for part in parts)
        if all(parts)
        else None
    )


def filter_patients(persons: list[dict]) -> list[dict]:
    return sorted(
        (person for person in persons if person["t_patient_id"] is not None),
        key=lambda p: p["t_person_id"],
    )


def brute_force_pairs(persons: list[dict]) -> list[tuple]:
    candidates = [
        person
        for person in filter_patients(persons)
        if person["person_dob"] and normalize_names(person)
    ]
    return [
        (
            a["t_person_id"],
            b["t_person_id"],
            distance,
            bool(a["person_pid"]) and a["person_pid"] == b["person_pid"],
        )
        for a, b in combinations(candidates, 2)
        if a["person_dob"] == b["person_dob"]
        and (
            distance := edit_distance(
                " ".join(normalize_names(a)), " ".join(normalize_names(b))
            )
        )
        <= 2
    ]


def brute_force_clusters(persons: list[dict]) -> list[tuple]:
    def get_match_keys(person: dict) -> set:
        hospital_number = person["patient_hn"] or ""
        citizen_id = person["person_pid"] or ""
        keys = (
            {("number", int(hospital_number))}
            if re.fullmatch("[0-9]+", hospital_number)
            else set()
        )
        if re.fullmatch("[0-9]{13}", citizen_id) and int(citizen_id):
            keys.add(("citizen", citizen_id))
        if person["person_dob"] and normalize_names(person):
            keys.add((person["person_dob"], normalize_names(person)))
        return keys

    clusters = []
    for person in filter_patients(persons):
        ids, match_keys = {person["t_person_id"]}, get_match_keys(person)
        for other in [cluster for cluster in clusters if cluster[1] & match_keys]:
            clusters.remove(other)
            ids, match_keys = ids | other[0], match_keys | other[1]
        clusters.append((ids, match_keys))
    return [(member, min(ids), len(ids)) for ids, _ in clusters for member in ids]


def brute_force_waves(persons: list[dict]) -> list[tuple]:
    ids = {person["t_person_id"] for person in persons}
    parents = {
        p["t_person_id"]: {p.get("father_person_id"), p.get("mother_person_id")} & ids
        for p in persons
    }
    waves, wave = {}, 0
    while ready := [
        child for child in ids - waves.keys() if parents[child] <= waves.keys()
    ]:
        waves |= dict.fromkeys(ready, wave)
        wave += 1
    return [
        (child, len(parents[child]), waves.get(child), child not in waves)
        for child in ids
    ]


def generate_edge_case_persons() -> list[dict]:
    rng = random.Random(11)

    def random_name() -> str | None:
        return rng.choice(
            [None, " ", *["".join(rng.choices("aAbÉé😀 ", k=rng.randint(1, 4)))] * 12]
        )

    def random_padded_number() -> str:
        return "0" * rng.randint(0, 25) + str(rng.randint(0, 99))

    def random_parent_id(child_index: int) -> str | None:
        return rng.choice(
            [
                None,
                "gone",
                f"p{rng.randint(0, child_index + 1):03}",
                f"p{max(child_index - 2, 0):03}",
            ]
        )

    return [
        {
            "t_person_id": f"p{index:03}",
            "t_patient_id": rng.choice([None, "", *["patient"] * 8]),
            "patient_hn": rng.choice([None, "", "x1", "000", random_padded_number()]),
            "person_pid": rng.choice(
                [None, "", "0" * 13, "123", f"{rng.randint(1, 150):013}"]
            ),
            "person_firstname": random_name(),
            "person_lastname": random_name(),
            "person_dob": rng.choice([None, date(1980, 5, 5), *[date(1900, 1, 1)] * 3]),
            "father_person_id": random_parent_id(index),
            "mother_person_id": random_parent_id(index),
        }
        for index in range(250)
    ]


@pytest.mark.parametrize("data", ["built", "rough_data", "empty_data"])
@pytest.mark.parametrize(
    ("job", "brute_force"),
    [
        (similar_patient_pairs, brute_force_pairs),
        (duplicate_patient_clusters, brute_force_clusters),
        (family_load_order, brute_force_waves),
    ],
)
def test_job_matches_brute_force(spark, request, tmp_path, job, brute_force, data):
    data_dir = (
        write_hospital_tables(tmp_path, t_person=generate_edge_case_persons())
        if data == "built"
        else request.getfixturevalue(data)
    )
    persons = pq.read_table(f"{data_dir}/t_person.parquet").to_pylist()

    assert to_multiset(job(spark, data_dir)) == to_multiset(brute_force(persons))


@pytest.fixture
def stagings(monkeypatch) -> list:
    """Record each DataFrame staged by the iterative operators."""
    staged_dfs = []
    for module in (graphs, similarity):
        monkeypatch.setattr(
            module,
            "stage_as_table",
            lambda df: staged_dfs.append(df) or stage_as_table(df),
        )
    return staged_dfs


@pytest.mark.parametrize("edits", [1, 2])
def test_splitting_oversized_buckets_preserves_all_pairs(frame, stagings, edits):
    rng = random.Random(edits)
    names = [
        "anna " + "".join(rng.choices("abc", k=rng.randint(0, 6))) for _ in range(120)
    ] + ["", "a", "ab"]
    df = frame(
        "id int, block int, name string",
        [(id_, 0, name) for id_, name in enumerate(names)],
    )
    distances = [
        (a, b, edit_distance(names[a], names[b]))
        for a, b in combinations(range(len(names)), 2)
    ]

    pairs_df = similarity.find_similar_pairs(df, "id", "block", "name", edits, crowd=3)

    assert len(stagings) > 3
    assert to_multiset(
        pairs_df.select("a.id", "b.id", "distance").collect()
    ) == to_multiset([d for d in distances if d[2] <= edits])


def test_duplicate_names_yield_each_pair_once(frame):
    df = frame(
        "id int, block int, name string",
        [(id_, 0, "same" if id_ else "sane") for id_ in range(250)],
    )

    pairs_df = similarity.find_similar_pairs(df, "id", "block", "name", edits=1).select(
        "a.id", "b.id", "distance"
    )

    assert to_multiset(pairs_df.collect()) == to_multiset(
        [(a, b, int(a == 0)) for a, b in combinations(range(250), 2)]
    )


def test_long_chain_converges_to_one_cluster_in_few_iterations(frame, stagings):
    ids = list(range(300))
    random.Random(2).shuffle(ids)
    df = frame(
        "id int, a string, b string",
        [(id_, str(n // 2), str((n + 1) // 2)) for n, id_ in enumerate(ids)],
    )

    clusters_df = graphs.cluster_by_shared_keys(df, "id", [df.a, df.b])

    assert to_multiset(clusters_df) == to_multiset([(id_, 0, 300) for id_ in ids])
    assert len(stagings) <= 10


def test_deep_and_cyclic_ancestry_converges_in_few_iterations(
    spark, tmp_path, stagings
):
    def make_person(
        person_id: str, father_id: str, mother_id: str | None = None
    ) -> dict:
        return {
            "t_person_id": person_id,
            "father_person_id": father_id,
            "mother_person_id": mother_id,
        }

    chain = [make_person(f"line{n}", f"line{n - 1}") for n in range(500)]
    sibling_pairs = [
        make_person(f"{side}{n}", f"left{n - 1}", f"right{n - 1}")
        for n in range(200)
        for side in ("left", "right")
    ]
    cycle = [make_person(f"loop{a}", f"loop{b}") for a, b in pairwise([*range(77), 0])]
    two_parent_chain = [
        make_person(f"braid{n}", f"braid{n - 2}", f"braid{n - 1}") for n in range(100)
    ]
    persons = [
        *chain,
        *sibling_pairs,
        *cycle,
        *two_parent_chain,
        make_person("below", "loop5", "line3"),
        make_person("own", "own", "own"),
    ]

    waves_df = family_load_order(
        spark, write_hospital_tables(tmp_path, t_person=persons)
    )

    assert to_multiset(waves_df) == to_multiset(brute_force_waves(persons))
    assert len(stagings) <= 12
