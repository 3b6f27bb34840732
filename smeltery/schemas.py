"""Table schemas and column name constants.

Stored column names and values are in Portuguese to match the feed and the dashboards. Code refers
to the columns through the English constants below.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

KEY = "id_enriquecimento"
WORKSPACE = "id_workspace"
NAME = "nome_workspace"
CONTACTS = "total_contatos"
TYPE = "tipo_contato"
STATUS = "status_processamento"
CREATED = "data_criacao"
UPDATED = "data_atualizacao"

PAYLOAD = "payload_original"
PROMOTED = "processado_gold"
FIRST_LOADED = "dw_ingested_at"
LAST_LOADED = "dw_updated_at"

DURATION = "duracao_processamento_minutos"
PER_CONTACT = "tempo_por_contato_minutos"
SUCCESS = "processamento_sucesso"
BAND = "categoria_tamanho_job"
REPROCESS = "necessita_reprocessamento"
STAMP = "data_atualizacao_dw"

RUN_START = "timestamp_inicio"
RUN_END = "timestamp_fim"

CYCLE = "cycle_at"
CYCLE_SECONDS = 300

# Values of the run log's workflow_name and status columns.
ORCHESTRATOR = "ORQUESTRADOR_5MIN"
RUN_SUCCEEDED = "SUCESSO"
RUN_FAILED = "ERRO"
RUN_UNKNOWN = "DESCONHECIDO"


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, primary key and other non-null columns.

    Full table writes sort files by the ``sorted_by`` columns, so filters on those columns can skip most files.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )

    def plus(self, **columns: str) -> Table:
        """Return a copy with additional columns, which read as null for rows stored without them."""
        return replace(self, columns={**self.columns, **columns})

    def only(self, *columns: str) -> Table:
        """Return a copy projected to the given columns."""
        return replace(
            self, columns={column: self.columns[column] for column in columns}
        )


JOB_FIELDS = {
    KEY: "string",
    WORKSPACE: "string",
    NAME: "string",
    CONTACTS: "int",
    TYPE: "string",
    STATUS: "string",
    CREATED: "timestamp_ntz",
    UPDATED: "timestamp_ntz",
}

# English aliases the feed may use for job fields. The workspace id has no alias.
ALIASES = {
    KEY: "id",
    NAME: "workspace_name",
    CONTACTS: "total_contacts",
    TYPE: "contact_type",
    STATUS: "status",
    CREATED: "created_at",
    UPDATED: "updated_at",
}

# One row per job: the most recently loaded version, untranslated.
BRONZE = Table(
    "bronze_enriquecimentos",
    {
        **JOB_FIELDS,
        PAYLOAD: "string",
        PROMOTED: "boolean",
        FIRST_LOADED: "timestamp_ntz",
        LAST_LOADED: "timestamp_ntz",
    },
    key=(KEY,),
    required=(WORKSPACE, FIRST_LOADED, LAST_LOADED),
)

# One row per job, translated, with its metrics, flags and size band. STAMP is the row's write timestamp.
GOLD = Table(
    "gold_enriquecimentos",
    {
        **JOB_FIELDS,
        DURATION: "decimal(10,2)",
        PER_CONTACT: "decimal(10,4)",
        SUCCESS: "boolean",
        BAND: "string",
        REPROCESS: "boolean",
        STAMP: "timestamp_ntz",
    },
    key=(KEY,),
    required=(WORKSPACE, STAMP),
    sorted_by=(STAMP,),
)

# One row per workflow run, with its details as JSON.
RUN_LOG = Table(
    "workflow_logs",
    {
        "id": "string",
        "workflow_name": "string",
        "status": "string",
        RUN_START: "timestamp_ntz",
        RUN_END: "timestamp_ntz",
        "quantidade_processada": "int",
        "quantidade_erros": "int",
        "mensagem_erro": "string",
        "detalhes": "string",
    },
    key=("id",),
    required=("workflow_name",),
)

# The three main warehouse tables, keyed by their report labels.
LAYERS = {"Bronze": BRONZE, "Gold": GOLD, "Logs": RUN_LOG}

# Raw HTTP responses from the feed. Rows with the same response_id are duplicates.
RESPONSES = Table(
    "feed_pages",
    {
        "response_id": "bigint",
        "pull_id": "bigint",
        CYCLE: "timestamp_ntz",
        "page": "int",
        "http_status": "int",
        "body": "string",
    },
)

# Pagination fields in a response's ``meta`` object.
META_FIELDS = {
    "page": "int",
    "limit": "int",
    "total_items": "bigint",
    "total_pages": "int",
    "has_next": "boolean",
    "has_previous": "boolean",
}

# Job versions delivered as typed records. Rows with the same arrival_id are duplicates.
DELIVERIES = Table(
    "feed_records", {"arrival_id": "bigint", CYCLE: "timestamp_ntz", **JOB_FIELDS}
)

# Quarantine tables: records that could not be loaded, with comma-separated rejection reasons.
REJECTED_RECORDS = Table(
    "rejected_records",
    {
        "response_id": "bigint",
        "pos": "int",
        CYCLE: "timestamp_ntz",
        "reasons": "string",
        "record_json": "string",
    },
    key=("response_id", "pos"),
)

REJECTED_DELIVERIES = Table(
    "rejected_deliveries",
    {**DELIVERIES.columns, "reasons": "string"},
    key=("arrival_id",),
)

# Job deletion requests. The job ids are raw user input.
DELETE_REQUESTS = Table(
    "delete_requests",
    {"delete_id": "bigint", KEY: "string", "requested_at": "timestamp_ntz"},
    key=("delete_id",),
)

# Saved job listing requests, with their URL query parameters as raw strings.
LISTING_REQUESTS = Table(
    "listing_requests",
    {
        "request_id": "bigint",
        "page_text": "string",
        "limit_text": "string",
        WORKSPACE: "string",
        STATUS: "string",
        "data_inicio": "string",
        "data_fim": "string",
    },
    key=("request_id",),
)
