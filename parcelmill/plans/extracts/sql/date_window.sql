SELECT * FROM announcements WHERE load_dtm::DATE BETWEEN DATE '2023-05-02' AND DATE '2024-06-30'
