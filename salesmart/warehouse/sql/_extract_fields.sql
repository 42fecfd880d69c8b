SELECT folder, unnest(kinds) AS kind, generate_subscripts(kinds, 1) AS place, len(kinds) AS width
FROM (
    SELECT folder, string_split(kinds, ' ') AS kinds
    FROM (VALUES
        ('Address', 'id text60 text60? text30 id text15 text44? uuid ts'),
        ('BillOfMaterials', 'id id? id ts ts? text3 small qty ts'),
        ('Document', 'node? int? text50 id flag text400 text8? text5 int small text? text? uuid ts'),
        ('ProductDocument', 'id node ts'),
        ('ProductReview', 'id id text50 ts text50 int text3850? ts'),
        ('PurchaseOrderHeader', 'id small small id id id ts ts? money money money money? ts'),
        ('PurchaseOrderDetail', 'id id ts small id money money? qty qty money? ts'),
        ('TransactionHistory', 'id id id int ts text1 int money ts'),
        ('TransactionHistoryArchive', 'id id id int ts text1 int money ts'),
        ('WorkOrder', 'id id int int? small ts ts? ts small? ts')
    ) layouts(folder, kinds)
)
