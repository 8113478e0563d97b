"""Shared common table expressions (CTEs) for building the SQL versions of the queries."""


def build_query(*parts: str) -> str:
    """Combine CTEs and a final ``SELECT`` into one query."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def graph(table: str, parallel: bool = False) -> str:
    """Build the undirected ``vertices``, ``edges`` and ``arcs`` CTEs from a table of id pairs."""
    return f"""
edge_rows AS (
  SELECT least(src, dst) AS src, greatest(src, dst) AS dst FROM {table} WHERE src IS NOT NULL AND dst IS NOT NULL),
vertices AS (SELECT DISTINCT unnest([src, dst]) AS id FROM edge_rows),
edges AS (
  SELECT src, dst, {"count(*)" if parallel else "1"} AS copies FROM edge_rows WHERE src <> dst GROUP BY src, dst),
arcs AS (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS nbr, copies FROM edges)"""


def non_null_edges(table: str) -> str:
    """Build an ``edges`` CTE from the rows with non-null ``src`` and ``dst``."""
    return f"edges AS (SELECT * FROM {table} WHERE src IS NOT NULL AND dst IS NOT NULL)"


def lengths(table: str) -> str:
    """Build the ``weighted_edges`` and ``costs`` CTEs for shortest paths from ``starts``, breaking ties by fewest hops."""
    return f"""
weighted_edges AS (
  SELECT least(src, dst) AS src, greatest(src, dst) AS dst, coalesce(min(hop_cost) FILTER (hop_cost > 0), 1) AS length
  FROM {table} WHERE src <> dst GROUP BY 1, 2),
weighted_arcs AS (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS nbr, length FROM weighted_edges),
costs(root, id, best) USING KEY (root, id) AS (
  SELECT root, root, [0, 0]::BIGINT[] FROM starts
  UNION ALL
  SELECT c.root, a.nbr, min([c.best[1] + a.length, c.best[2] + 1])
  FROM costs c JOIN weighted_arcs a USING (id) LEFT JOIN recurring.costs k ON k.root = c.root AND k.id = a.nbr
  WHERE k.best IS NULL OR [c.best[1] + a.length, c.best[2] + 1] < k.best GROUP BY c.root, a.nbr)"""


DEGREES = "degrees AS (SELECT id, count(nbr) AS degree FROM vertices LEFT JOIN arcs USING (id) GROUP BY id)"

ALL_ROOTS = "starts AS (SELECT id AS root FROM vertices)"

LISTED_ROOTS = (
    "starts AS (SELECT id AS root FROM vertices WHERE id IN (SELECT root FROM roots))"
)

COMPONENTS = """
smallest(id, component) USING KEY (id) AS (
  SELECT id, id FROM vertices
  UNION ALL
  SELECT a.nbr, min(s.component) FROM smallest s JOIN arcs a USING (id) JOIN recurring.smallest k ON k.id = a.nbr
  WHERE s.component < k.component GROUP BY a.nbr),
components AS (SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM smallest)"""

# Two edges incident to a vertex are in the same block if their other endpoints stay connected when it is removed.
BLOCK_VERTICES = """
sides(gone, id, side) USING KEY (gone, id) AS (
  SELECT id, nbr, nbr FROM arcs
  UNION ALL
  SELECT s.gone, a.nbr, min(s.side)
  FROM sides s JOIN arcs a USING (id) LEFT JOIN recurring.sides k ON k.gone = s.gone AND k.id = a.nbr
  WHERE a.nbr <> s.gone AND (k.side IS NULL OR s.side < k.side) GROUP BY s.gone, a.nbr),
fans AS (
  SELECT a.id, side, [least(a.id, nbr), greatest(a.id, nbr)] AS edge
  FROM arcs a JOIN sides s ON gone = a.id AND s.id = nbr),
fan_links AS (
  SELECT unnest([edge, hub]) AS edge, unnest([hub, edge]) AS other
  FROM (SELECT edge, min(edge) OVER (PARTITION BY id, side) AS hub FROM fans)),
named(edge, block) USING KEY (edge) AS (
  SELECT [src, dst], [src, dst] FROM edges
  UNION ALL
  SELECT other, min(n.block) FROM named n JOIN fan_links USING (edge) JOIN recurring.named k ON k.edge = other
  WHERE n.block < k.block GROUP BY other),
block_vertices AS (
  SELECT DISTINCT block[1] AS block_src, block[2] AS block_dst, id,
    count(*) OVER (PARTITION BY block) // 2 AS block_edges, component_size - side_size AS weight
  FROM fans JOIN named USING (edge) JOIN components USING (id)
  JOIN (SELECT gone AS id, side, count(*) AS side_size FROM sides GROUP BY ALL) USING (id, side))"""

REACH = """
reach(root, id, dist, paths) USING KEY (root, id) AS (
  SELECT root, root, 0, 1::DOUBLE FROM starts
  UNION ALL
  SELECT r.root, a.nbr, r.dist + 1, sum(r.paths * a.copies) FROM reach r JOIN arcs a USING (id)
  WHERE NOT EXISTS (SELECT 1 FROM recurring.reach k WHERE k.root = r.root AND k.id = a.nbr)
  GROUP BY r.root, a.nbr, r.dist)"""

DAG = """
dag AS (
  SELECT p.root, p.id AS parent, c.id AS child, c.dist, a.copies
  FROM reach p JOIN arcs a USING (id) JOIN reach c ON c.root = p.root AND c.id = a.nbr WHERE c.dist - p.dist = 1)"""


def flows(target_filter: str = "true") -> str:
    """Build the ``pulls``, ``flows`` and undirected ``scores`` CTEs over ``dag`` for matching targets in ``reach``."""
    return f"""
walks(root, id, pull) AS (
  SELECT root, id, 1 / paths FROM reach WHERE {target_filter}
  UNION ALL
  SELECT d.root, d.parent, sum(w.pull * d.copies)
  FROM walks w JOIN dag d ON d.root = w.root AND d.child = w.id GROUP BY d.root, d.parent),
pulls AS (SELECT root, id, sum(pull) AS pull FROM walks GROUP BY root, id),
flows AS (
  SELECT d.*, p.paths * c.pull AS flow
  FROM dag d LEFT JOIN reach p ON p.root = d.root AND p.id = d.parent
  LEFT JOIN pulls c ON c.root = d.root AND c.id = d.child),
loads AS (
  SELECT least(parent, child) AS src, greatest(parent, child) AS dst, sum(flow) AS flow FROM flows GROUP BY 1, 2),
scores AS (SELECT src, dst, coalesce(flow / 2, 0) AS betweenness FROM edges LEFT JOIN loads USING (src, dst))"""


SCORES = ",".join([REACH, DAG, flows()])

SCORE_PER_ROW = """
SELECT src, dst, coalesce(betweenness, 0) AS betweenness FROM edge_rows LEFT JOIN scores USING (src, dst)"""

TRIANGLE_CORNERS = """
corners AS (
  SELECT a.nbr AS ego, e.src, e.dst
  FROM edges e JOIN arcs a ON a.id = e.src JOIN arcs b ON b.id = e.dst AND b.nbr = a.nbr)"""

CITIES = """
cities AS (SELECT id, coalesce(city, 'unknown') AS city FROM vertices LEFT JOIN members ON member_id = id)"""

PARSED_LINES = r"""
split_lines AS (SELECT *, regexp_extract_all(line, '[^ \t\r]+') AS fields FROM edge_lines),
numbers AS (
  SELECT *,
    CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN try_cast(fields[1] AS BIGINT) END AS a,
    CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN try_cast(fields[2] AS BIGINT) END AS b
  FROM split_lines),
kinds AS (
  SELECT *, CASE WHEN len(fields) = 0 THEN 'blank' WHEN starts_with(fields[1], '#') THEN 'comment'
    WHEN a IS NULL OR b IS NULL THEN 'malformed' ELSE 'edge' END AS kind
  FROM numbers),
listed_edges AS (SELECT file_name, least(a, b) AS src, greatest(a, b) AS dst FROM kinds WHERE kind = 'edge')"""

TIE_STATES = """
tie_states AS (
  SELECT least(src, dst) AS src, greatest(src, dst) AS dst,
    arg_max(kind = 'add', (event_time, event_id)) AS is_present,
    arg_max(event_id, (event_time, event_id)) AS last_event_id, count(DISTINCT event_id) AS events
  FROM contact_events
  WHERE src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL AND kind IN ('add', 'remove') GROUP BY 1, 2)"""

CHANGED_CONTACTS = f"""{TIE_STATES},
old_contacts AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM contacts WHERE src <> dst),
changed_contacts AS (
  SELECT src, dst FROM old_contacts FULL JOIN tie_states USING (src, dst) WHERE coalesce(is_present, true))"""


def simple_betweenness_query(table: str, *ctes: str) -> str:
    """Build a query for exact edge betweenness on the simple graph of ``table``, which may be defined in ``ctes``."""
    return build_query(*ctes, graph(table), ALL_ROOTS, SCORES, "SELECT * FROM scores")
